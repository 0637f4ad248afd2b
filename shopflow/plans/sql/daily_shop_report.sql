WITH actives AS (SELECT dt AS day, user_id FROM {daily_active_devices} WHERE dt IS NOT NULL),
wide AS (SELECT create_date AS day, order_id, user_id, split_total_amount FROM {order_wide_join}),
days AS (SELECT day FROM actives UNION SELECT day FROM wide)
SELECT day,
    (SELECT count(*) FROM actives a WHERE a.day = d.day) AS devices,
    (SELECT count(DISTINCT user_id) FROM actives a WHERE a.day = d.day) AS active_users,
    (SELECT count(*) FROM wide w WHERE w.day = d.day) AS lines,
    (SELECT count(DISTINCT order_id) FROM wide w WHERE w.day = d.day) AS orders,
    (SELECT count(DISTINCT user_id) FROM wide w WHERE w.day = d.day) AS buyers,
    (SELECT count(DISTINCT w.user_id) FROM wide w JOIN actives a ON a.day = w.day AND a.user_id = CAST(w.user_id AS VARCHAR) WHERE w.day = d.day) AS active_buyers,
    (SELECT coalesce(sum(split_total_amount), 0) FROM wide w WHERE w.day = d.day) AS amount
FROM days d
