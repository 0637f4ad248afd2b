SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS DATE) AS dt,
    last_page_id AS from_page, page_id AS to_page, count(*) AS moves, count(DISTINCT mid) AS devices
FROM {log_pages}
WHERE last_page_id IS NOT NULL AND last_page_id <> ''
GROUP BY ALL
