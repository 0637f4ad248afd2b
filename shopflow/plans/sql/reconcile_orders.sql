WITH o AS (SELECT * FROM {order_header_inserts}),
l AS (SELECT order_id, sum(split_total_amount) AS amount FROM {order_line_inserts} GROUP BY order_id),
p AS (
    SELECT order_id, sum(amount) AS amount FROM (
        SELECT DISTINCT ON (data_id) op, coalesce(TRY_CAST(json_extract_string(jline, '$.data.order_id') AS BIGINT), 0) AS order_id,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.total_amount') AS DECIMAL(16,2)), 0) AS amount
        FROM {change_records} WHERE "table" = 'payment_info' AND op IS NOT NULL AND data_id IS NOT NULL ORDER BY data_id, change_seq DESC
    ) WHERE op <> 'D' GROUP BY order_id
)
SELECT k.order_id, o.id IS NOT NULL AS has_order, s.order_status, coalesce(l.amount, 0) AS lines_amount, coalesce(p.amount, 0) AS paid_amount,
    o.total_amount - o.feight_fee + o.feight_fee_reduce - coalesce(l.amount, 0) AS line_gap, o.total_amount - coalesce(p.amount, 0) AS paid_gap
FROM (SELECT id AS order_id FROM o UNION SELECT order_id FROM l UNION SELECT order_id FROM p) k
LEFT JOIN o ON o.id = k.order_id LEFT JOIN l ON l.order_id = k.order_id LEFT JOIN p ON p.order_id = k.order_id
LEFT JOIN {order_header_snapshot} s ON s.id = k.order_id
