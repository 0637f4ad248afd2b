SELECT CAST(arrival_ts AS DATE) AS arrival_date, "table", count(*) AS changes, count(*) FILTER (WHERE higher < arrival_ts) AS late_changes,
    max((epoch_us(arrival_ts) - epoch_us(higher)) // 1000000) FILTER (WHERE higher < arrival_ts) AS max_late_s
FROM (
    SELECT *, min(arrival_ts) OVER (PARTITION BY source, "table", id ORDER BY change_seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS higher
    FROM (
        SELECT source, change_seq, arrival_ts, json_extract_string(j, '$.table') AS "table", json_extract_string(j, '$.data.id') AS id
        FROM (
            SELECT DISTINCT 'shop' AS source, change_seq, arrival_ts, CASE WHEN json_valid(line) THEN line END AS j FROM db_changes
            UNION ALL SELECT DISTINCT 'members', change_seq, arrival_ts, CASE WHEN json_valid(line) THEN line END FROM member_changes
        )
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
            AND json_extract_string(j, '$.type') IN ('insert', 'bootstrap-insert', 'update', 'delete')
    ) WHERE id IS NOT NULL
) GROUP BY ALL
