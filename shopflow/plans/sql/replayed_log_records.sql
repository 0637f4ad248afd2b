SELECT line, count(*) AS copies, count(DISTINCT (topic_partition, log_offset)) AS records,
    arg_min(topic_partition, (log_offset, topic_partition)) AS first_partition,
    min(log_offset) AS first_offset
FROM app_log
WHERE line IS NOT NULL AND line <> ''
GROUP BY line
HAVING count(*) > 1
