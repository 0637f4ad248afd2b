SELECT h.id, h.province_id, p.province_name, p.area_code AS province_area_code,
    p.iso_3166_2 AS province_3166_2_code, p.iso_code AS province_iso_code
FROM {order_header_inserts} h LEFT JOIN {province_dimension} p ON p.province_id = CAST(h.province_id AS VARCHAR)
