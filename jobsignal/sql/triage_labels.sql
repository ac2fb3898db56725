SELECT account_id, job_id, job_key, v1_category, v1_reasoning, v1_rule,
       CAST(CASE WHEN v1_category = 'NoAction' THEN 0 ELSE money_at_risk END AS DECIMAL(18,2)) AS v1_money_at_risk,
       is_demo AS v1_is_demo, is_engaged AS v1_has_engagement
FROM labels2
