SELECT js.job_key, CAST(js.customer_id IS NOT NULL AS INTEGER) AS has_customer,
       CAST(js.estimate_count > 0 AND js.quote_count > 0 AS INTEGER) AS estimate_to_quote,
       CAST(js.quote_count > 0 AND js.invoice_count > 0 AS INTEGER) AS quote_to_invoice
FROM js
