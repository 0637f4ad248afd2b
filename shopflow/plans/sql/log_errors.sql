SELECT topic_partition, log_offset, mid, ts, CAST(json_extract(jline, '$.err') AS VARCHAR) AS err, line AS raw
FROM {log_records} WHERE valid AND has_err
