SELECT detail_id, order_id, create_date, create_hour FROM {order_wide_join}
