SELECT l.detail_id, l.order_id, CASE WHEN h.id IS NULL THEN 'no_header' ELSE 'out_of_window' END AS reason
FROM {order_line_inserts} l LEFT JOIN {order_header_inserts} h ON l.order_id = h.id
WHERE h.id IS NULL OR NOT (l.create_ts BETWEEN h.create_ts - INTERVAL 24 HOUR AND h.create_ts + INTERVAL 24 HOUR)
