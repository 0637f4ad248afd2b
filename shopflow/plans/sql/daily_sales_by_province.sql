SELECT create_date, province_id, max(province_name) AS province_name, count(*) AS lines,
    count(DISTINCT order_id) AS orders, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
FROM {order_wide_join} GROUP BY create_date, province_id
