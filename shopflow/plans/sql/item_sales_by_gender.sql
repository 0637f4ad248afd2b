SELECT CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE user_gender END AS name, value FROM (
    SELECT user_gender, count(*) AS n, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS value
    FROM {item_lines} WHERE user_gender IS NOT NULL GROUP BY user_gender
    ORDER BY n DESC, user_gender LIMIT 100
)
