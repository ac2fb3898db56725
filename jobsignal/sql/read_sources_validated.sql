SELECT 'job_changes' AS source, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (account_id IS NULL OR job_id IS NULL OR entity_revision IS NULL)) AS rows_valid,
       count(*) FILTER (WHERE account_id IS NULL OR job_id IS NULL OR entity_revision IS NULL) AS rows_quarantined FROM job_changes
UNION ALL SELECT 'quote_changes', count(*),
       count(*) FILTER (WHERE NOT (account_id IS NULL OR quote_id IS NULL OR entity_revision IS NULL OR job_id IS NULL)),
       count(*) FILTER (WHERE account_id IS NULL OR quote_id IS NULL OR entity_revision IS NULL OR job_id IS NULL) FROM quote_changes
UNION ALL SELECT 'invoice_changes', count(*),
       count(*) FILTER (WHERE NOT (account_id IS NULL OR invoice_id IS NULL OR entity_revision IS NULL OR job_id IS NULL)),
       count(*) FILTER (WHERE account_id IS NULL OR invoice_id IS NULL OR entity_revision IS NULL OR job_id IS NULL) FROM invoice_changes
UNION ALL SELECT 'appointment_changes', count(*),
       count(*) FILTER (WHERE NOT (account_id IS NULL OR appointment_id IS NULL OR entity_revision IS NULL OR job_id IS NULL)),
       count(*) FILTER (WHERE account_id IS NULL OR appointment_id IS NULL OR entity_revision IS NULL OR job_id IS NULL) FROM appointment_changes
UNION ALL SELECT 'estimate_changes', count(*),
       count(*) FILTER (WHERE NOT (account_id IS NULL OR estimate_id IS NULL OR entity_revision IS NULL OR job_id IS NULL)),
       count(*) FILTER (WHERE account_id IS NULL OR estimate_id IS NULL OR entity_revision IS NULL OR job_id IS NULL) FROM estimate_changes
UNION ALL SELECT 'ui_actions', count(*),
       count(*) FILTER (WHERE NOT (account_id IS NULL OR action_timestamp IS NULL)),
       count(*) FILTER (WHERE account_id IS NULL OR action_timestamp IS NULL) FROM ui_actions
