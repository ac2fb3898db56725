, t AS (SELECT noisy_category AS category, target AS code, count(*) AS train_count FROM split WHERE NOT in_test GROUP BY 1, 2)
SELECT category, code, train_count,
       (SELECT sum(train_count) FROM t) / ((SELECT count(*) FROM t) * train_count)::DOUBLE AS weight
FROM t
