SELECT job_key, account_id, job_id, v1_category, noisy_category, target, is_chosen FROM noisy3
