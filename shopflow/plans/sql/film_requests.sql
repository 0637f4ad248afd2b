-- One row per write request with, for each field, whether the doc gives it and its value.
SELECT write_seq, op, doc_id,
    json_extract(doc, '$.name') IS NOT NULL AS has_name,
    json_extract_string(doc, '$.name') AS name,
    json_extract(doc, '$.doubanScore') IS NOT NULL AS has_doubanScore,
    TRY_CAST(json_extract_string(doc, '$.doubanScore') AS DOUBLE) AS doubanScore,
    json_extract(doc, '$.actorList') IS NOT NULL AS has_actorList,
    CASE WHEN json_type(doc, '$.actorList') = 'ARRAY'
         THEN json_transform(json_extract(doc, '$.actorList'), '[{"id":"BIGINT","name":"VARCHAR"}]') END AS actorList
FROM (SELECT DISTINCT ON (write_seq) * FROM film_writes WHERE write_seq IS NOT NULL)
