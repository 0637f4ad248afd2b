-- record_json with the page row as a JSON object that still holds null fields (compare it as parsed JSON without them).
SELECT topic_partition, log_offset,
    CAST(json_object('mid', mid, 'user_id', user_id, 'province_id', province_id, 'channel', channel, 'is_new', is_new,
        'model', model, 'operate_system', operate_system, 'version_code', version_code, 'brand', brand,
        'page_id', page_id, 'last_page_id', last_page_id, 'page_item', page_item, 'page_item_type', page_item_type,
        'during_time', during_time, 'sourceType', sourceType, 'ts', ts) AS VARCHAR) AS value
FROM {log_pages}
