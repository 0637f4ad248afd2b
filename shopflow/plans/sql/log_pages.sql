SELECT topic_partition, log_offset,
    json_extract_string(jline, '$.common.mid') AS mid,
    json_extract_string(jline, '$.common.uid') AS user_id,
    json_extract_string(jline, '$.common.ar') AS province_id,
    json_extract_string(jline, '$.common.ch') AS channel,
    json_extract_string(jline, '$.common.is_new') AS is_new,
    json_extract_string(jline, '$.common.md') AS model,
    json_extract_string(jline, '$.common.os') AS operate_system,
    json_extract_string(jline, '$.common.vc') AS version_code,
    json_extract_string(jline, '$.common.ba') AS brand,
    json_extract_string(jline, '$.page.page_id') AS page_id,
    json_extract_string(jline, '$.page.last_page_id') AS last_page_id,
    json_extract_string(jline, '$.page.item') AS page_item,
    json_extract_string(jline, '$.page.item_type') AS page_item_type,
    coalesce(TRY_CAST(json_extract_string(jline, '$.page.during_time') AS BIGINT), 0) AS during_time,
    json_extract_string(jline, '$.page.source_type') AS sourceType,
    ts
FROM {log_records}
WHERE valid AND NOT has_err AND has_page
