SELECT day, item, count(*) FILTER (WHERE kind = 'd') AS impressions, count(*) FILTER (WHERE kind = 'p') AS views,
    count(*) FILTER (WHERE kind = 'a') AS actions, count(*) FILTER (WHERE kind = 'o') AS order_lines, sum(units) AS units
FROM (
    SELECT 'd' AS kind, CAST(make_timestamp(ts * 1000) AS DATE) AS day, display_item AS item, 0 AS units FROM {log_displays} WHERE display_item_type = 'sku_id'
    UNION ALL SELECT 'p', CAST(make_timestamp(ts * 1000) AS DATE), page_item, 0 FROM {log_pages} WHERE page_item_type = 'sku_id'
    UNION ALL SELECT 'a', CAST(make_timestamp(coalesce(action_ts, ts) * 1000) AS DATE), action_item, 0 FROM {log_actions} WHERE action_item_type = 'sku_id'
    UNION ALL SELECT 'o', create_date, CAST(sku_id AS VARCHAR), sku_num FROM {order_wide_join}
) WHERE item IS NOT NULL GROUP BY day, item
