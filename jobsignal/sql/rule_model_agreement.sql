SELECT count(*) AS n_jobs, count(*) FILTER (WHERE predicted_category = v1_category) AS n_agree,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_category = v1_category) / count(*)::DOUBLE END AS agreement
FROM fixture
