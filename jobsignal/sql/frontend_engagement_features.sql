SELECT cj.job_key, cj.account_id, CAST(coalesce(f.n, 0) AS DOUBLE) AS fe_total_action_count,
       CAST(coalesce(f.n_cat, 0) AS DOUBLE) AS fe_distinct_action_categories,
       CAST(coalesce(DATE '2026-03-23' - f.last_date, 0) AS DOUBLE) AS fe_days_since_last_action,
       CASE WHEN f.last_date IS NULL THEN 0.0 ELSE f.n / greatest(1, f.last_date - f.first_date + 1)::DOUBLE END AS fe_action_velocity,
       CAST(coalesce(f.n, 0) > 0 AS INTEGER) AS fe_has_any_action
FROM cj LEFT JOIN fe_acc f USING (account_id)
