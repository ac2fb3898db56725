SELECT job_key, has_quote, has_invoice, has_appointment, has_estimate, has_any_entity, completeness_score,
       lifecycle_stage, has_draft_quote, has_sent_quote, has_draft_invoice, has_sent_invoice
FROM feat
