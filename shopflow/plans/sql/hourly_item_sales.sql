SELECT create_date, create_hour, sku_id, count(*) AS lines, CAST(sum(sku_num) AS BIGINT) AS units,
    CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
FROM {order_wide_join} GROUP BY ALL
