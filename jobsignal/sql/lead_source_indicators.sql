, c AS (SELECT coalesce(lower(trim(lead_source)), 'unknown') AS lead_source, count(*) AS job_count FROM cj GROUP BY 1),
top AS (SELECT lead_source FROM c ORDER BY job_count DESC, lead_source LIMIT 5)
SELECT cj.job_key, 'lead_source_' || top.lead_source AS column_name,
       CAST(coalesce(lower(trim(cj.lead_source)), 'unknown') = top.lead_source AS INTEGER) AS indicator
FROM cj, top
