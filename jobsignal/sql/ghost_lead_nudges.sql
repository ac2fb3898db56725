SELECT job_key, account_id, job_id, days_since_created, 'CreateQuote' AS nudge_action, 'Quote' AS nudge_entity
FROM js WHERE NOT is_engaged AND days_since_created >= 30
