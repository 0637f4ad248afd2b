SELECT actor_id, count(*) AS films, avg(doubanScore) AS avg_score FROM (
    SELECT unnest(list_distinct(list_filter(list_transform(actorList, lambda a: a.id), lambda x: x IS NOT NULL))) AS actor_id, doubanScore FROM films
) GROUP BY actor_id
