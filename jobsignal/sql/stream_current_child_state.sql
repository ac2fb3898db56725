SELECT 'quote' AS entity, account_id, quote_id AS child_id, job_id, entity_revision, last_quote_event_ts AS last_event_ts FROM cur_quotes
UNION ALL SELECT 'invoice', account_id, invoice_id, job_id, entity_revision, last_invoice_event_ts FROM cur_invoices
UNION ALL SELECT 'appointment', account_id, appointment_id, job_id, entity_revision, last_appt_event_ts FROM cur_appointments
UNION ALL SELECT 'estimate', account_id, estimate_id, job_id, entity_revision, last_estimate_event_ts FROM cur_estimates
