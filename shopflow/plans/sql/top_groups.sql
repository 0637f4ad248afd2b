SELECT actor_name, count(*) AS films FROM (
    SELECT unnest(list_distinct(list_filter(list_transform(actorList, lambda a: a.name), lambda x: x IS NOT NULL))) AS actor_name FROM films
) GROUP BY actor_name ORDER BY films DESC, actor_name LIMIT 10
