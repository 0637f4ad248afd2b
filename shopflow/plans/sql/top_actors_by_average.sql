SELECT actor_name, count(*) AS film_count, avg(doubanScore) AS avg_score FROM (
    SELECT unnest(list_distinct(list_filter(list_transform(actorList, lambda a: a.name), lambda x: x IS NOT NULL))) AS actor_name, doubanScore FROM films
) GROUP BY actor_name ORDER BY avg_score DESC NULLS LAST, actor_name LIMIT 10
