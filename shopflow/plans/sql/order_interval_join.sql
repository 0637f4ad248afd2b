SELECT l.order_id, l.detail_id, h.create_ts AS header_ts, l.create_ts AS line_ts
FROM {order_line_inserts} l JOIN {order_header_inserts} h
  ON l.order_id = h.id AND l.create_ts BETWEEN h.create_ts - INTERVAL 24 HOUR AND h.create_ts + INTERVAL 24 HOUR
