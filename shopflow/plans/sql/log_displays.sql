SELECT p.topic_partition, p.log_offset, CAST(i + 1 AS INTEGER) AS display_seq,
    p.mid, p.user_id, p.province_id, p.channel, p.is_new, p.model, p.operate_system, p.version_code, p.brand,
    p.page_id, p.last_page_id, p.page_item, p.page_item_type, p.during_time, p.sourceType,
    json_extract_string(r.jline, '$.displays[' || i || '].display_type') AS display_type,
    json_extract_string(r.jline, '$.displays[' || i || '].item') AS display_item,
    json_extract_string(r.jline, '$.displays[' || i || '].item_type') AS display_item_type,
    json_extract_string(r.jline, '$.displays[' || i || '].order') AS display_order,
    json_extract_string(r.jline, '$.displays[' || i || '].pos_id') AS display_pos_id,
    p.ts
FROM {log_pages} p
JOIN {log_records} r USING (topic_partition, log_offset)
CROSS JOIN LATERAL (
    SELECT unnest(range(CAST(CASE WHEN json_type(r.jline, '$.displays') = 'ARRAY' THEN json_array_length(r.jline, '$.displays') ELSE 0 END AS BIGINT))) AS i
)
