SELECT detail_id, sku_name FROM {tokenize_text}
WHERE len(regexp_extract_all(lower('red'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+')) > 0
  AND list_has_all(tokens, regexp_extract_all(lower('red'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+'))
