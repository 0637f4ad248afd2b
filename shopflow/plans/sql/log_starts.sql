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
    json_extract_string(jline, '$.start.entry') AS entry,
    json_extract_string(jline, '$.start.open_ad_id') AS open_ad_id,
    coalesce(TRY_CAST(json_extract_string(jline, '$.start.loading_time') AS BIGINT), 0) AS loading_time_ms,
    coalesce(TRY_CAST(json_extract_string(jline, '$.start.open_ad_ms') AS BIGINT), 0) AS open_ad_ms,
    coalesce(TRY_CAST(json_extract_string(jline, '$.start.open_ad_skip_ms') AS BIGINT), 0) AS open_ad_skip_ms,
    ts
FROM {log_records}
WHERE valid AND NOT has_err AND has_start
