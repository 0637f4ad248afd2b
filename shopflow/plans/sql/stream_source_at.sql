SELECT DISTINCT ON (topic_partition, log_offset) topic_partition, log_offset, arrival_ts, line
FROM app_log
WHERE (topic_partition = 0 AND log_offset >= 50)
   OR (topic_partition = 1 AND log_offset >= 1000000000)
   OR (topic_partition = 2 AND log_offset >= 2000000040)
   OR (topic_partition = 3 AND log_offset >= 3500000000)
