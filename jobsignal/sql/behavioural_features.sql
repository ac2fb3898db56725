SELECT job_key, has_emergency_language, status_indicates_done,
       CAST(s IN ('cancelled', 'canceled') AS INTEGER) AS status_is_cancelled, CAST(s = 'new' AS INTEGER) AS status_is_new,
       CAST(s = 'quoted' AS INTEGER) AS status_is_quoted, status_is_confirmed,
       CAST(s = 'new' AND has_any_entity = 1 AS INTEGER) AS status_mismatch, has_future_appointment,
       work_done_no_invoice, approved_no_next_step, estimate_no_quote, draft_quote_unsent, draft_invoice_unsent
FROM feat
