-- A document is there after a day if the last put or delete of its id by then was a put, or if there was none and it was there before.
WITH requests AS (SELECT DISTINCT ON (write_seq) *, CAST(issued_at AS DATE) AS day FROM film_writes WHERE write_seq IS NOT NULL),
days AS (SELECT day, count(*) AS requests FROM requests GROUP BY day),
resets AS (
    SELECT d.day, r.doc_id, arg_max(r.op, r.write_seq) AS op FROM days d JOIN requests r ON r.day <= d.day
    WHERE r.op IN ('index', 'delete') AND r.doc_id IS NOT NULL GROUP BY ALL
)
SELECT day, requests,
    (SELECT count(*) FROM resets r WHERE r.day = d.day AND r.op = 'index')
    + (SELECT count(*) FROM films f WHERE f.id NOT IN (SELECT doc_id FROM resets r WHERE r.day = d.day))
    + (SELECT count(*) FROM requests r WHERE r.day <= d.day AND (r.op = 'create' OR (r.op = 'index' AND r.doc_id IS NULL))) AS documents
FROM days d
