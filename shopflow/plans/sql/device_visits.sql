SELECT mid, visit_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages, sum(during_time) AS during_time,
    first(page_id ORDER BY ts, topic_partition, log_offset) AS entry_page, last(page_id ORDER BY ts, topic_partition, log_offset) AS exit_page
FROM (
    SELECT *, count(*) FILTER (WHERE last_page_id IS NULL) OVER (PARTITION BY mid ORDER BY ts, topic_partition, log_offset) AS visit_no
    FROM {log_pages}
) GROUP BY mid, visit_no
