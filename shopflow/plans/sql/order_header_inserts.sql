SELECT id, province_id, user_id, order_status, expire_time, refundable_time, operate_time,
    total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee, feight_fee_reduce,
    create_time, create_ts, change_seq
FROM {order_header_rows} WHERE create_ts IS NOT NULL
