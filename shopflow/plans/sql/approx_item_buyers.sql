SELECT sku_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_buyers FROM {order_wide_join} GROUP BY sku_id
