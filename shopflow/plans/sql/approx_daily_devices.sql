SELECT dt, CAST(count(*) AS DOUBLE) AS approx_devices FROM {first_entries} GROUP BY dt
