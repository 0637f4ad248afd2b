SELECT "table", id, change_seq, op, valid_from, valid_to, is_current FROM (
    SELECT *, lead(valid_from) OVER later AS valid_to, lead(change_seq) OVER later IS NULL AS is_current
    FROM (
        SELECT 'shop' AS source, "table", data_id AS id, change_seq, op, TRY_CAST(json_extract_string(jline, '$.ts') AS BIGINT) AS valid_from
        FROM {routed_changes} WHERE parsed AND op IS NOT NULL AND has_data AND as_dim AND data_id IS NOT NULL
        UNION ALL
        SELECT 'members', json_extract_string(j, '$.table'), json_extract_string(j, '$.data.id'), change_seq,
            CASE json_extract_string(j, '$.type') WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' ELSE 'I' END,
            TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT)
        FROM (SELECT DISTINCT change_seq, CASE WHEN json_valid(line) THEN line END AS j FROM member_changes)
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
            AND json_extract_string(j, '$.type') IN ('insert', 'bootstrap-insert', 'update', 'delete')
            AND json_extract_string(j, '$.data.id') IS NOT NULL
    )
    WINDOW later AS (PARTITION BY source, "table", id ORDER BY change_seq)
) WHERE op <> 'D'
