SELECT count(*) AS dau_total FROM {first_entries} WHERE dt = DATE '2025-06-10'
