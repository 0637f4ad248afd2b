-- dimension_changes with the row data as JSON text in its original form (compare it as parsed JSON).
SELECT change_seq, "table", data_id AS id, op, CAST(json_extract(jline, '$.data') AS VARCHAR) AS data
FROM {routed_changes}
WHERE parsed AND op IS NOT NULL AND has_data AND as_dim AND data_id IS NOT NULL
