SELECT b.name, CAST(coalesce(sum(g.amount) FILTER (WHERE g.user_age >= b.lo AND g.user_age < b.hi), 0) AS DECIMAL(26,2)) AS value
FROM (
    SELECT user_age, count(*) AS n, sum(split_total_amount) AS amount
    FROM {item_lines} WHERE user_age IS NOT NULL GROUP BY user_age
    ORDER BY n DESC, user_age LIMIT 100
) g
CROSS JOIN (VALUES ('20岁以下', -2147483648, 20), ('20到29岁', 20, 30), ('30岁以上', 30, 2147483647)) AS b(name, lo, hi)
GROUP BY b.name
HAVING count(*) > 0
