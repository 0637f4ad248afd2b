SELECT dt, count(*) AS devices FROM {first_entries} GROUP BY dt
