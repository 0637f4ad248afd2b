-- parse_db_changes with the row data as JSON text in its original form (compare it as parsed JSON).
SELECT change_seq, parsed, "table", type,
    CASE WHEN parsed THEN TRY_CAST(json_extract_string(jline, '$.ts') AS BIGINT) END AS commit_ts,
    CASE WHEN has_data THEN CAST(json_extract(jline, '$.data') AS VARCHAR) END AS data,
    data_id
FROM {change_records}
