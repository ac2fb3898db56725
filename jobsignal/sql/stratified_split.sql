SELECT job_key, account_id, job_id, noisy_category, target, in_test FROM split
