SELECT dt, province_id, max(province_name) AS province_name, count(*) AS devices
FROM {daily_active_devices} GROUP BY dt, province_id
