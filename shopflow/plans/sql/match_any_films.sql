SELECT id, name, CAST(len(list_filter(list_distinct(q), lambda x: list_contains(tokens, x))) AS INTEGER) AS matched
FROM {film_tokens} WHERE list_has_any(tokens, q)
