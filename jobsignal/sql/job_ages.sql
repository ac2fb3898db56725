SELECT job_key, account_id, job_id, days_since_created, days_since_last_job_event FROM js
