SELECT next_action_type, count(*) AS job_count FROM actions GROUP BY next_action_type
