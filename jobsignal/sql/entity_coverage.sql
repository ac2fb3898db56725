SELECT e.entity, e.n AS jobs_with, t.total AS total_jobs, CASE WHEN t.total > 0 THEN e.n / t.total::DOUBLE END AS share
FROM (SELECT 'quote' AS entity, count(*) FILTER (WHERE quote_count > 0) AS n FROM js
      UNION ALL SELECT 'invoice', count(*) FILTER (WHERE invoice_count > 0) FROM js
      UNION ALL SELECT 'appointment', count(*) FILTER (WHERE appointment_count > 0) FROM js
      UNION ALL SELECT 'estimate', count(*) FILTER (WHERE estimate_count > 0) FROM js) e,
     (SELECT count(*) AS total FROM js) t
