SELECT count(*) AS actionable_jobs, CAST(coalesce(sum(js.money_at_risk), 0) AS DOUBLE) AS actionable_money_at_risk
FROM fixture f JOIN js USING (job_key) WHERE f.predicted_category IN ('Urgent', 'Require Follow Up')
