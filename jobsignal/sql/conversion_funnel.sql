SELECT stage_order, stage, job_count, job_count / (SELECT count(*) FROM js)::DOUBLE AS share FROM (
  SELECT 1 AS stage_order, 'All jobs' AS stage, count(*) AS job_count FROM js
  UNION ALL SELECT 2, 'Quote created', count(*) FILTER (WHERE quote_count > 0) FROM js
  UNION ALL SELECT 3, 'Quote sent', count(*) FILTER (WHERE has_ever_sent_quote) FROM js
  UNION ALL SELECT 4, 'Quote approved', count(*) FILTER (WHERE has_approved_quote) FROM js
  UNION ALL SELECT 5, 'Appointment', count(*) FILTER (WHERE appointment_count > 0) FROM js
  UNION ALL SELECT 6, 'Invoice', count(*) FILTER (WHERE invoice_count > 0) FROM js
  UNION ALL SELECT 7, 'Invoice paid', count(*) FILTER (WHERE has_settled_invoice) FROM js)
