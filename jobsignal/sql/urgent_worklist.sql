SELECT row_number() OVER (ORDER BY f.money_at_risk DESC, a.job_key) AS rank, a.job_key, a.account_id,
       f.money_at_risk, a.next_action_type
FROM actions a JOIN feat f USING (job_key) WHERE a.predicted_category = 'Urgent'
