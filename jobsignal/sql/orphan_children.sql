SELECT 'quote' AS entity, account_id, quote_id AS child_id, job_id FROM coh_quotes q
 WHERE NOT EXISTS (SELECT 1 FROM cur_jobs j WHERE j.account_id = q.account_id AND j.job_id = q.job_id)
UNION ALL
SELECT 'invoice', account_id, invoice_id, job_id FROM coh_invoices q
 WHERE NOT EXISTS (SELECT 1 FROM cur_jobs j WHERE j.account_id = q.account_id AND j.job_id = q.job_id)
UNION ALL
SELECT 'appointment', account_id, appointment_id, job_id FROM coh_appointments q
 WHERE NOT EXISTS (SELECT 1 FROM cur_jobs j WHERE j.account_id = q.account_id AND j.job_id = q.job_id)
UNION ALL
SELECT 'estimate', account_id, estimate_id, job_id FROM coh_estimates q
 WHERE NOT EXISTS (SELECT 1 FROM cur_jobs j WHERE j.account_id = q.account_id AND j.job_id = q.job_id)
