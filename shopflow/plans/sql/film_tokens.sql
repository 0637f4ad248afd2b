-- Films with the search tokens of their names and of the sample query.
SELECT *,
    regexp_extract_all(lower(coalesce(name, '')), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+') AS tokens,
    regexp_extract_all(lower('red sea'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+') AS q
FROM films
