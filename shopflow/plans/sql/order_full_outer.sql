SELECT coalesce(h.id, l.order_id) AS order_id, l.detail_id, h.id IS NOT NULL AS has_header, l.detail_id IS NOT NULL AS has_line
FROM {order_header_inserts} h FULL OUTER JOIN {order_line_inserts} l ON h.id = l.order_id
