WITH day AS (
    SELECT detail_id, regexp_extract_all(lower(coalesce(sku_name, '')), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+') AS tokens
    FROM {order_wide_join} WHERE create_date = DATE '2025-06-10'
),
stats AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(len(tokens)) AS avgdl FROM day),
q AS (SELECT unnest(regexp_extract_all(lower('red'), '\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+')) AS t),
qd AS (SELECT t, CAST((SELECT count(*) FROM day WHERE list_contains(day.tokens, u.t)) AS DOUBLE) AS df FROM (SELECT DISTINCT t FROM q) u),
hits AS (
    SELECT * FROM day
    WHERE (SELECT count(*) FROM q) > 0 AND list_has_all(tokens, (SELECT list(t) FROM q))
),
scored AS (
    SELECT h.detail_id,
        sum(ln(1 + (s.n - qd.df + 0.5) / (qd.df + 0.5))
            * len(list_filter(h.tokens, lambda x: x = q.t)) * 2.2
            / (len(list_filter(h.tokens, lambda x: x = q.t)) + 1.2 * (0.25 + 0.75 * len(h.tokens) / s.avgdl))) AS score
    FROM hits h CROSS JOIN stats s CROSS JOIN q JOIN qd ON qd.t = q.t
    GROUP BY h.detail_id
)
SELECT detail_id, score, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, detail_id) AS INTEGER) AS rank FROM scored
