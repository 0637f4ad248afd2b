SELECT CAST(province_id AS VARCHAR) AS group_value, lines, amount FROM (
    SELECT province_id, count(*) AS lines, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
    FROM {item_lines} WHERE province_id IS NOT NULL GROUP BY province_id
    ORDER BY lines DESC, province_id LIMIT 100
)
