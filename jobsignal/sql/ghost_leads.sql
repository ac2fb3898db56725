SELECT count(*) AS total_jobs, count(*) FILTER (WHERE NOT is_engaged) AS ghost_jobs,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT is_engaged) / count(*)::DOUBLE END AS ghost_share
FROM js
