SELECT id, name, doubanScore, actorList FROM films
WHERE id NOT IN (SELECT doc_id FROM film_writes WHERE op = 'delete' AND doc_id IS NOT NULL)
