, v AS (
SELECT 'jobs' AS source, count(*) AS rows_read, count(*) FILTER (WHERE account_id IS NULL OR job_id IS NULL OR entity_revision IS NULL) AS rows_quarantined, (SELECT count(*) FROM cj) AS current_rows FROM job_changes
UNION ALL SELECT 'quotes', count(*), count(*) FILTER (WHERE account_id IS NULL OR quote_id IS NULL OR entity_revision IS NULL OR job_id IS NULL), (SELECT count(*) FROM coh_quotes) FROM quote_changes
UNION ALL SELECT 'invoices', count(*), count(*) FILTER (WHERE account_id IS NULL OR invoice_id IS NULL OR entity_revision IS NULL OR job_id IS NULL), (SELECT count(*) FROM coh_invoices) FROM invoice_changes
UNION ALL SELECT 'appointments', count(*), count(*) FILTER (WHERE account_id IS NULL OR appointment_id IS NULL OR entity_revision IS NULL OR job_id IS NULL), (SELECT count(*) FROM coh_appointments) FROM appointment_changes
UNION ALL SELECT 'estimates', count(*), count(*) FILTER (WHERE account_id IS NULL OR estimate_id IS NULL OR entity_revision IS NULL OR job_id IS NULL), (SELECT count(*) FROM coh_estimates) FROM estimate_changes
UNION ALL SELECT 'fe_actions', count(*), count(*) FILTER (WHERE account_id IS NULL OR action_timestamp IS NULL), (SELECT count(*) FROM coh_actions) FROM ui_actions)
SELECT * FROM v
