SELECT h.id, h.user_id, u.gender AS user_gender, u.user_age
FROM {order_header_inserts} h LEFT JOIN {user_dimension} u ON u.user_id = CAST(h.user_id AS VARCHAR)
