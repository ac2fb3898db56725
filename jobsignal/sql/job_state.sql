SELECT job_key, account_id, job_id, quote_count, invoice_count, appointment_count, estimate_count,
       has_sent_quote, has_draft_quote, has_approved_quote, has_sent_invoice, has_draft_invoice,
       has_settled_invoice AS has_paid_invoice, has_overdue_invoice, is_engaged
FROM js
