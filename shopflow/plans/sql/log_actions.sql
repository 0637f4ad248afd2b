SELECT p.topic_partition, p.log_offset, CAST(i + 1 AS INTEGER) AS action_seq,
    p.mid, p.user_id, p.province_id, p.channel, p.is_new, p.model, p.operate_system, p.version_code, p.brand,
    p.page_id, p.last_page_id, p.page_item, p.page_item_type, p.during_time, p.sourceType,
    json_extract_string(r.jline, '$.actions[' || i || '].action_id') AS action_id,
    json_extract_string(r.jline, '$.actions[' || i || '].item') AS action_item,
    json_extract_string(r.jline, '$.actions[' || i || '].item_type') AS action_item_type,
    TRY_CAST(json_extract_string(r.jline, '$.actions[' || i || '].ts') AS BIGINT) AS action_ts,
    p.ts
FROM {log_pages} p
JOIN {log_records} r USING (topic_partition, log_offset)
CROSS JOIN LATERAL (
    SELECT unnest(range(CAST(CASE WHEN json_type(r.jline, '$.actions') = 'ARRAY' THEN json_array_length(r.jline, '$.actions') ELSE 0 END AS BIGINT))) AS i
)
