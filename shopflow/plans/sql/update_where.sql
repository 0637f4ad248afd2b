SELECT id,
    CASE WHEN name = (SELECT name FROM films WHERE name IS NOT NULL ORDER BY id LIMIT 1) THEN 'renamed' ELSE name END AS name,
    doubanScore, actorList
FROM films
