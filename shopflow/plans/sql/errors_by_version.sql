SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS DATE) AS dt,
    json_extract_string(jline, '$.common.vc') AS version_code,
    count(*) AS records,
    count(*) FILTER (WHERE has_err) AS error_records,
    count(DISTINCT mid) FILTER (WHERE has_err) AS error_devices
FROM {log_records} WHERE valid
GROUP BY ALL
