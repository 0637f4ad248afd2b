-- One row per change (copies on change_seq folded) with its parsed envelope.
-- JSON functions read jline, the line when it is valid JSON and null otherwise.
SELECT *,
    CASE WHEN parsed THEN json_extract_string(jline, '$.table') END AS "table",
    CASE WHEN parsed THEN json_extract_string(jline, '$.type') END AS type,
    CASE WHEN parsed THEN CASE json_extract_string(jline, '$.type')
        WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I' WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END END AS op,
    parsed AND coalesce(json_type(jline, '$.data') = 'OBJECT', false) AS has_data,
    CASE WHEN parsed AND json_type(jline, '$.data') = 'OBJECT' THEN json_extract_string(jline, '$.data.id') END AS data_id
FROM (
    SELECT *,
        coalesce(json_type(jline) = 'OBJECT' AND json_type(jline, '$.table') = 'VARCHAR' AND json_type(jline, '$.type') = 'VARCHAR', false) AS parsed
    FROM (
        SELECT DISTINCT ON (change_seq) change_seq, topic_partition, log_offset, arrival_ts, line,
            CASE WHEN coalesce(json_valid(line), false) THEN line END AS jline
        FROM db_changes
    )
)
