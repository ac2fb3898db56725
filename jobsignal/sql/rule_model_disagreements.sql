SELECT job_key, account_id, job_id, v1_category, predicted_category, confidence, in_test
FROM fixture WHERE predicted_category <> v1_category
