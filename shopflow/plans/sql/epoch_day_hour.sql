SELECT topic_partition, log_offset, ts,
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS DATE) AS dt,
    lpad(CAST(CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS hr
FROM {log_pages}
