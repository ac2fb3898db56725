SELECT c.display_order, c.category, count(f.job_key) AS job_count,
       count(f.job_key) / (SELECT count(*) FROM fixture)::DOUBLE AS share
FROM (VALUES (1, 'Urgent'), (2, 'Require Follow Up'), (3, 'Cold'), (4, 'NoAction')) c(display_order, category)
LEFT JOIN fixture f ON f.predicted_category = c.category
GROUP BY c.display_order, c.category
