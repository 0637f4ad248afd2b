SELECT user_id, gender, birthday,
    CASE WHEN birthday IS NOT NULL THEN CAST(floor(((year(DATE '2025-06-15') * 10000 + month(DATE '2025-06-15') * 100 + day(DATE '2025-06-15'))
        - (year(birthday) * 10000 + month(birthday) * 100 + day(birthday))) / 10000.0) AS INTEGER) END AS user_age,
    op, change_seq
FROM (
    SELECT data_id AS user_id, op, change_seq,
        json_extract_string(jline, '$.data.gender') AS gender,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(jline, '$.data.birthday'), ''), '\d{4}-\d{2}-\d{2}')
             THEN CAST(try_strptime(json_extract_string(jline, '$.data.birthday'), '%Y-%m-%d') AS DATE) END AS birthday,
        row_number() OVER (PARTITION BY data_id ORDER BY change_seq DESC) AS rn
    FROM {change_records}
    WHERE parsed AND "table" = 'user_info' AND op IS NOT NULL AND has_data AND data_id IS NOT NULL
) WHERE rn = 1
