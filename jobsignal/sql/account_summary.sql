SELECT f.account_id, count(*) AS total_jobs, count(*) FILTER (WHERE predicted_category = 'Urgent') AS urgent_count,
       count(*) FILTER (WHERE predicted_category = 'Require Follow Up') AS followup_count,
       count(*) FILTER (WHERE predicted_category = 'Cold') AS cold_count,
       CAST(sum(js.money_at_risk) AS DOUBLE) AS total_money_at_risk, avg(confidence) AS avg_confidence
FROM fixture f JOIN js USING (job_key) GROUP BY f.account_id
