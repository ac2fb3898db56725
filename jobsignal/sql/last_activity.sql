SELECT job_key, account_id, job_id, last_activity_ts, idle_days FROM jsi
