SELECT output, record_count FROM (
    SELECT 'page' AS output, (SELECT count(*) FROM {log_pages}) AS record_count
    UNION ALL SELECT 'display', (SELECT count(*) FROM {log_displays})
    UNION ALL SELECT 'action', (SELECT count(*) FROM {log_actions})
    UNION ALL SELECT 'start', (SELECT count(*) FROM {log_starts})
    UNION ALL SELECT 'error', (SELECT count(*) FROM {log_records} WHERE valid AND has_err)
    UNION ALL SELECT 'reject', (SELECT count(*) FROM {log_records} WHERE NOT valid)
)
