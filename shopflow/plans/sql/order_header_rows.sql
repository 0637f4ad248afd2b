-- Typed order headers as first inserted (highest change_seq per id), unparsable times kept.
SELECT * EXCLUDE (rn),
    CASE WHEN regexp_full_match(coalesce(create_time, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS create_ts
FROM (
    SELECT
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.id') AS BIGINT), 0) AS id,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.province_id') AS BIGINT), 0) AS province_id,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.user_id') AS BIGINT), 0) AS user_id,
        json_extract_string(jline, '$.data.order_status') AS order_status,
        json_extract_string(jline, '$.data.expire_time') AS expire_time,
        json_extract_string(jline, '$.data.refundable_time') AS refundable_time,
        json_extract_string(jline, '$.data.operate_time') AS operate_time,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.total_amount') AS DECIMAL(16,2)), 0) AS total_amount,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.activity_reduce_amount') AS DECIMAL(16,2)), 0) AS activity_reduce_amount,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.coupon_reduce_amount') AS DECIMAL(16,2)), 0) AS coupon_reduce_amount,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.original_total_amount') AS DECIMAL(16,2)), 0) AS original_total_amount,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.feight_fee') AS DECIMAL(16,2)), 0) AS feight_fee,
        coalesce(TRY_CAST(json_extract_string(jline, '$.data.feight_fee_reduce') AS DECIMAL(16,2)), 0) AS feight_fee_reduce,
        json_extract_string(jline, '$.data.create_time') AS create_time,
        change_seq, arrival_ts,
        row_number() OVER (PARTITION BY coalesce(TRY_CAST(json_extract_string(jline, '$.data.id') AS BIGINT), 0) ORDER BY change_seq DESC) AS rn
    FROM {change_records}
    WHERE parsed AND "table" = 'order_info' AND op = 'I' AND has_data AND data_id IS NOT NULL
) WHERE rn = 1
