, c AS (SELECT coalesce(lower(trim(lead_source)), 'unknown') AS lead_source, count(*) AS job_count FROM cj GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, lead_source) AS INTEGER) AS rank, lead_source, job_count,
       'lead_source_' || lead_source AS column_name
FROM c ORDER BY job_count DESC, lead_source LIMIT 5
