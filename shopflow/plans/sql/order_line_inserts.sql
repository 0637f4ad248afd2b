SELECT detail_id, order_id, sku_id, sku_name, order_price, sku_num, create_time,
    split_total_amount, split_activity_amount, split_coupon_amount, create_ts, change_seq FROM (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(create_time, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS create_ts,
        row_number() OVER (PARTITION BY detail_id ORDER BY change_seq DESC) AS rn
    FROM (
        SELECT
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.id') AS BIGINT), 0) AS detail_id,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.order_id') AS BIGINT), 0) AS order_id,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.sku_id') AS BIGINT), 0) AS sku_id,
            json_extract_string(jline, '$.data.sku_name') AS sku_name,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.order_price') AS DECIMAL(16,2)), 0) AS order_price,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.sku_num') AS BIGINT), 0) AS sku_num,
            json_extract_string(jline, '$.data.create_time') AS create_time,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.split_total_amount') AS DECIMAL(16,2)), 0) AS split_total_amount,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.split_activity_amount') AS DECIMAL(16,2)), 0) AS split_activity_amount,
            coalesce(TRY_CAST(json_extract_string(jline, '$.data.split_coupon_amount') AS DECIMAL(16,2)), 0) AS split_coupon_amount,
            change_seq
        FROM {change_records}
        WHERE parsed AND "table" = 'order_detail' AND op = 'I' AND has_data AND data_id IS NOT NULL
    )
) WHERE rn = 1 AND create_ts IS NOT NULL
