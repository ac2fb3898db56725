SELECT job_key, account_id, job_id, is_demo FROM js
