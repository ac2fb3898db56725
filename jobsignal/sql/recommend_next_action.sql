SELECT job_key, account_id, job_id, predicted_category, next_action_type, next_action_entity, next_action_reason FROM actions
