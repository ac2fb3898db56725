SELECT job_key, account_id, job_id, open_quote_count, warm_quote_age, stale_quote_age FROM js
