SELECT account_id, n AS fe_total_action_count, n_cat AS fe_distinct_action_categories, last_date AS last_action_date,
       CAST(coalesce(DATE '2026-03-23' - last_date, 0) AS DOUBLE) AS fe_days_since_last_action,
       CASE WHEN last_date IS NULL THEN 0.0 ELSE n / greatest(1, last_date - first_date + 1)::DOUBLE END AS fe_action_velocity
FROM fe_acc
