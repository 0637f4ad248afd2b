-- One row per app-log record (copies on the record key folded) with its validity and shape.
-- JSON functions read jline, the line when it is valid JSON and null otherwise.
SELECT
    topic_partition, log_offset, arrival_ts, line, jline, is_obj, mid_text, int_ts,
    is_obj AND coalesce(mid_text, '') <> '' AND int_ts AS valid,
    CASE WHEN NOT is_obj THEN 'parse'
         WHEN coalesce(mid_text, '') = '' THEN 'no_common'
         WHEN NOT int_ts THEN 'no_ts' END AS reason,
    CASE WHEN is_obj AND coalesce(mid_text, '') <> '' AND int_ts THEN TRY_CAST(json_extract_string(jline, '$.ts') AS BIGINT) END AS ts,
    CASE WHEN is_obj THEN mid_text END AS mid,
    is_obj AND coalesce(mid_text, '') <> '' AND int_ts AND coalesce(json_type(jline, '$.page') = 'OBJECT', false) AS has_page,
    is_obj AND coalesce(mid_text, '') <> '' AND int_ts AND coalesce(json_type(jline, '$.start') = 'OBJECT', false) AS has_start,
    is_obj AND coalesce(mid_text, '') <> '' AND int_ts AND coalesce(json_type(jline, '$.err') <> 'NULL', false) AS has_err
FROM (
    SELECT *,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.common.mid') END AS mid_text,
        is_obj AND coalesce(json_type(jline, '$.ts') = 'BIGINT'
              OR (json_type(jline, '$.ts') = 'UBIGINT' AND TRY_CAST(json_extract_string(jline, '$.ts') AS HUGEINT) <= 9223372036854775807), false) AS int_ts
    FROM (
        SELECT *, coalesce(json_type(jline) = 'OBJECT', false) AS is_obj
        FROM (
            SELECT DISTINCT ON (topic_partition, log_offset) topic_partition, log_offset, arrival_ts, line,
                CASE WHEN coalesce(json_valid(line), false) THEN line END AS jline
            FROM app_log
        )
    )
)
