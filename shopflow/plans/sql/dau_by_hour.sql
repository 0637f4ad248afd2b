SELECT hr, count(*) AS devices FROM {first_entries} WHERE dt = DATE '2025-06-10' GROUP BY hr
