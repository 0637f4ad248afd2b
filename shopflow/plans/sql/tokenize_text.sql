SELECT detail_id, sku_name,
    regexp_extract_all(lower(coalesce(sku_name, '')), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+') AS tokens
FROM {order_line_inserts}
