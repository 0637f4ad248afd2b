SELECT cohort_dt, dt, dt - cohort_dt AS days_since, count(*) AS devices,
    max(count(*) FILTER (WHERE dt = cohort_dt)) OVER (PARTITION BY cohort_dt) AS cohort_devices
FROM (SELECT dt, min(dt) OVER (PARTITION BY mid) AS cohort_dt FROM {daily_first_entry}) GROUP BY cohort_dt, dt
