-- Headers, lines and pairs by the day they arrived; a pair arrives with the later of its halves.
SELECT arrival_date, headers, lines, pairs, CAST(sum(lines - pairs) OVER (ORDER BY arrival_date) AS BIGINT) AS waiting_lines
FROM (
    SELECT CAST(arrival_ts AS DATE) AS arrival_date, count(*) FILTER (WHERE event = 'header') AS headers,
        count(*) FILTER (WHERE event = 'line') AS lines, count(*) FILTER (WHERE event = 'pair') AS pairs
    FROM (
        SELECT 'header' AS event, c.arrival_ts FROM {order_header_inserts} h JOIN {change_records} c USING (change_seq)
        UNION ALL SELECT 'line', c.arrival_ts FROM {order_line_inserts} l JOIN {change_records} c USING (change_seq)
        UNION ALL SELECT 'pair', greatest(a.arrival_ts, b.arrival_ts) FROM {order_interval_join} p
            JOIN {order_header_inserts} h ON h.id = p.order_id JOIN {change_records} a ON a.change_seq = h.change_seq
            JOIN {order_line_inserts} l ON l.detail_id = p.detail_id JOIN {change_records} b ON b.change_seq = l.change_seq
    ) GROUP BY ALL
)
