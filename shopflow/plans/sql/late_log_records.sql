SELECT arrival_date, count(*) AS records,
    count(*) FILTER (WHERE late_us > 3600000000) AS late_over_1h,
    count(*) FILTER (WHERE late_us > 86400000000) AS late_over_1d,
    count(*) FILTER (WHERE late_us < 0) AS early,
    CAST(floor(max(late_us) / 1000000.0) AS BIGINT) AS max_lateness_s
FROM (
    SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(arrival_ts) / 86400000000.0) AS INTEGER) AS DATE) AS arrival_date,
        epoch_us(arrival_ts) - ts * 1000 AS late_us
    FROM {log_records} WHERE valid
)
GROUP BY arrival_date
