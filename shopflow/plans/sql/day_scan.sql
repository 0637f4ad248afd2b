SELECT dt, mid, hr, ts, user_id, province_id FROM {daily_active_devices} WHERE dt = DATE '2025-06-10'
