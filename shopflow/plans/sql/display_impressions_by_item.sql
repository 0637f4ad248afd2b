SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS DATE) AS dt,
    display_item_type, display_item, count(*) AS impressions, count(DISTINCT mid) AS devices
FROM {log_displays} GROUP BY ALL
