SELECT 'jobs' AS source, count(*) AS row_count FROM cj
UNION ALL SELECT 'quotes', count(*) FROM coh_quotes
UNION ALL SELECT 'invoices', count(*) FROM coh_invoices
UNION ALL SELECT 'appointments', count(*) FROM coh_appointments
UNION ALL SELECT 'estimates', count(*) FROM coh_estimates
UNION ALL SELECT 'fe_actions', count(*) FROM coh_actions
