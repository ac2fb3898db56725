SELECT c.category, count(f.job_key) AS job_count, CAST(coalesce(sum(js.money_at_risk), 0) AS DOUBLE) AS total_money_at_risk
FROM (VALUES ('NoAction'), ('Cold'), ('Require Follow Up'), ('Urgent')) c(category)
LEFT JOIN fixture f ON f.predicted_category = c.category LEFT JOIN js USING (job_key)
GROUP BY c.category
