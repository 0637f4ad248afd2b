SELECT CAST(DATE '1970-01-01' + CAST(floor(coalesce(action_ts, ts) / 86400000.0) AS INTEGER) AS DATE) AS dt,
    action_id, count(*) AS actions
FROM {log_actions} GROUP BY ALL
