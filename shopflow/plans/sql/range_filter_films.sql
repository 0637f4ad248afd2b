SELECT id, name, doubanScore FROM {film_tokens} WHERE doubanScore >= 5.0 AND list_has_any(tokens, q)
