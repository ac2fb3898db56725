, vals AS (SELECT 'quote' AS entity, CAST(total AS DOUBLE) AS v FROM coh_quotes WHERE total IS NOT NULL
           UNION ALL SELECT 'invoice', CAST(total AS DOUBLE) FROM coh_invoices WHERE total IS NOT NULL),
ents AS (SELECT * FROM (VALUES ('quote'), ('invoice')) e(entity)),
q AS (SELECT entity, count(*) AS n, quantile_cont(v, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]) AS qs FROM vals GROUP BY entity),
lv AS (SELECT * FROM (VALUES (1, 0.0), (2, 0.1), (3, 0.25), (4, 0.5), (5, 0.75), (6, 0.9), (7, 0.99), (8, 1.0)) l(i, quantile))
SELECT ents.entity, lv.quantile, coalesce(q.n, 0) AS n_values, q.qs[lv.i] AS value
FROM ents CROSS JOIN lv LEFT JOIN q ON q.entity = ents.entity
