SELECT c.account_id,
  count(a.account_id) FILTER (WHERE a.action_category = 'Workflow Management') AS fe_workflow_management_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Quote Sent') AS fe_quote_sent_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Invoice Sent') AS fe_invoice_sent_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Estimate Sent') AS fe_estimate_sent_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Appointment Created') AS fe_appointment_created_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'New Job Created') AS fe_new_job_created_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Note Added') AS fe_note_added_count,
  count(a.account_id) FILTER (WHERE a.action_category = 'Payment Receipt Sent') AS fe_payment_receipt_sent_count
FROM cohort_members c LEFT JOIN coh_actions a USING (account_id)
GROUP BY c.account_id
