, met AS (
  SELECT account_id, job_id, last_quote_event_ts AS met_at, unnest([2, CASE WHEN lower(trim(quote_status)) IN ('sent', 'issued', 'approved', 'rejected') THEN 3 END, CASE WHEN is_approved THEN 4 END]) AS stage_order FROM quote_changes
  UNION ALL SELECT account_id, job_id, last_appt_event_ts, 5 FROM appointment_changes
  UNION ALL SELECT account_id, job_id, last_invoice_event_ts, unnest([6, CASE WHEN lower(trim(invoice_status)) = 'paid' OR paid_timestamp IS NOT NULL THEN 7 END]) FROM invoice_changes)
SELECT job_key, stage_order, ['Quote created', 'Quote sent', 'Quote approved', 'Appointment', 'Invoice', 'Invoice paid'][stage_order - 1] AS stage,
       min(met_at) AS reached_at, (epoch_us(min(met_at)) - epoch_us(any_value(job_created_timestamp))) / 86400000000 AS days_since_created
FROM cj JOIN met USING (account_id, job_id)
WHERE stage_order IS NOT NULL AND met_at IS NOT NULL GROUP BY job_key, stage_order
