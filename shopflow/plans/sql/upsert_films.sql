SELECT id, name, doubanScore, actorList FROM films WHERE id NOT IN (
    SELECT doc_id FROM {film_requests} WHERE op = 'index' AND doc_id IS NOT NULL)
UNION ALL
SELECT doc_id, name, doubanScore, actorList FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY write_seq DESC) AS rn
    FROM {film_requests} WHERE op = 'index' AND doc_id IS NOT NULL
) WHERE rn = 1
