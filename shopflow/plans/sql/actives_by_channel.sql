SELECT dt, channel, count(*) AS devices FROM {first_entries} GROUP BY dt, channel
