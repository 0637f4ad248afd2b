SELECT province_id, province_name, iso_code, iso_3166_2, area_code, change_seq FROM (
    SELECT data_id AS province_id, change_seq,
        json_extract_string(jline, '$.data.name') AS province_name,
        json_extract_string(jline, '$.data.iso_code') AS iso_code,
        json_extract_string(jline, '$.data.iso_3166_2') AS iso_3166_2,
        json_extract_string(jline, '$.data.area_code') AS area_code,
        row_number() OVER (PARTITION BY data_id ORDER BY change_seq DESC) AS rn
    FROM {change_records}
    WHERE parsed AND "table" = 'base_province' AND op IS NOT NULL AND has_data AND data_id IS NOT NULL
) WHERE rn = 1
