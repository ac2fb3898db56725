SELECT job_key, account_id, job_id, work_done FROM js
