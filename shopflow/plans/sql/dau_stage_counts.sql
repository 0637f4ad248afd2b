SELECT d.dt,
    count(*) AS page_rows,
    count(*) FILTER (WHERE p.last_page_id IS NULL) AS entry_rows,
    count(DISTINCT p.mid) FILTER (WHERE p.last_page_id IS NULL) AS first_rows
FROM {log_pages} p JOIN {epoch_day_hour} d USING (topic_partition, log_offset)
GROUP BY d.dt
