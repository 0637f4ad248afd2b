SELECT id, create_time, CAST(create_ts AS DATE) AS create_date,
    CASE WHEN create_ts IS NOT NULL THEN substr(create_time, 12, 2) END AS create_hour
FROM {order_header_rows}
