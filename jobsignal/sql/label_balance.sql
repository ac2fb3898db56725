SELECT c.category, c.code, count(n.job_key) AS job_count,
       count(n.job_key) / (SELECT count(*) FROM noisy3)::DOUBLE AS share
FROM (VALUES ('NoAction', 0), ('Cold', 1), ('Require Follow Up', 2), ('Urgent', 3)) c(category, code)
LEFT JOIN noisy3 n ON n.noisy_category = c.category
GROUP BY c.category, c.code
