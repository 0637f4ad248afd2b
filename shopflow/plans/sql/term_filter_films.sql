SELECT id, name FROM films WHERE name = (SELECT name FROM films WHERE name IS NOT NULL ORDER BY id LIMIT 1)
