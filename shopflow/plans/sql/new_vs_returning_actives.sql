SELECT dt, is_new, count(*) AS devices FROM {first_entries} GROUP BY dt, is_new
