-- Each device's first visit entry per UTC day, with the page-row columns of that entry.
SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, d.dt, d.hr,
        row_number() OVER (PARTITION BY d.dt, e.mid ORDER BY e.ts, e.topic_partition, e.log_offset) AS rn
    FROM {session_entries} e
    JOIN {epoch_day_hour} d USING (topic_partition, log_offset)
) WHERE rn = 1
