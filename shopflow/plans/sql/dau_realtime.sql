SELECT 'dauTotal' AS series, CAST(NULL AS VARCHAR) AS hr, (SELECT count(*) FROM {first_entries} WHERE dt = DATE '2025-06-10') AS value
UNION ALL
SELECT CASE WHEN dt = DATE '2025-06-10' THEN 'dauTd' ELSE 'dauYd' END, hr, count(*)
FROM {first_entries} WHERE dt IN (DATE '2025-06-10', DATE '2025-06-09') GROUP BY dt, hr
