SELECT h.id, h.user_id, max(struct_pack(s := u.change_seq, g := u.gender)).g AS user_gender, max(u.change_seq) AS user_change_seq
FROM (SELECT * FROM {order_header_rows} WHERE create_ts IS NOT NULL) h
LEFT JOIN (
    SELECT data_id, change_seq, arrival_ts, json_extract_string(jline, '$.data.gender') AS gender
    FROM {change_records}
    WHERE parsed AND "table" = 'user_info' AND op IS NOT NULL AND has_data AND data_id IS NOT NULL
) u ON u.data_id = CAST(h.user_id AS VARCHAR) AND u.arrival_ts <= h.arrival_ts
GROUP BY h.id, h.user_id
