-- mirror_shop_tables with the row data as JSON text in its original form (compare it as parsed JSON).
SELECT "table", id, commit_ts, data FROM (
    SELECT *, row_number() OVER (PARTITION BY "table", id
        ORDER BY commit_ts DESC NULLS LAST, arrival_ts DESC, log_offset DESC, topic_partition DESC, line DESC) AS place
    FROM (
        SELECT json_extract_string(j, '$.table') AS "table", json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.type') AS type,
            TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS commit_ts, CAST(json_extract(j, '$.data') AS VARCHAR) AS data,
            arrival_ts, log_offset, topic_partition, line
        FROM (
            SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM (
                SELECT topic_partition, log_offset, arrival_ts, line FROM db_changes
                UNION ALL SELECT topic_partition, log_offset, arrival_ts, line FROM member_changes
            )
        )
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
            AND json_extract_string(j, '$.type') IN ('insert', 'bootstrap-insert', 'update', 'delete')
    ) WHERE id IS NOT NULL
) WHERE place = 1 AND type <> 'delete'
