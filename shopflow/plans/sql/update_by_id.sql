SELECT f.id,
    CASE WHEN u.l_name IS NOT NULL THEN u.l_name.v ELSE f.name END AS name,
    CASE WHEN u.l_score IS NOT NULL THEN u.l_score.v ELSE f.doubanScore END AS doubanScore,
    CASE WHEN u.l_actors IS NOT NULL THEN u.l_actors.v ELSE f.actorList END AS actorList
FROM films f LEFT JOIN (
    SELECT doc_id,
        max(struct_pack(s := write_seq, v := name)) FILTER (WHERE has_name) AS l_name,
        max(struct_pack(s := write_seq, v := doubanScore)) FILTER (WHERE has_doubanScore) AS l_score,
        max(struct_pack(s := write_seq, v := actorList)) FILTER (WHERE has_actorList) AS l_actors
    FROM {film_requests} WHERE op = 'update' AND doc_id IS NOT NULL GROUP BY doc_id
) u ON u.doc_id = f.id
