SELECT entry, count(*) AS starts, avg(loading_time_ms) AS avg_loading_ms, max(loading_time_ms) AS max_loading_ms
FROM {log_starts} GROUP BY entry
