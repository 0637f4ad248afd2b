-- Wide order lines of the day whose product name contains every token of the item query.
SELECT * FROM {order_wide_join}
WHERE create_date = DATE '2025-06-10'
  AND len(regexp_extract_all(lower('red'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+')) > 0
  AND list_has_all(regexp_extract_all(lower(coalesce(sku_name, '')), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+'),
                   regexp_extract_all(lower('red'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+'))
