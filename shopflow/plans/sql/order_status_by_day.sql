SELECT CAST(h.create_ts AS DATE) AS create_date, s.order_status, count(*) AS orders,
    count(*) FILTER (WHERE s.op = 'D') AS deleted
FROM {order_header_inserts} h LEFT JOIN {order_header_snapshot} s ON s.id = h.id
GROUP BY ALL
