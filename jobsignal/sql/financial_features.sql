SELECT job_key, CAST(max_quote_total AS DOUBLE) AS max_quote_total, CAST(sum_quote_total AS DOUBLE) AS sum_quote_total,
       CAST(has_approved_quote AS INTEGER) AS has_approved_quote,
       CAST(max_invoice_total AS DOUBLE) AS max_invoice_total, CAST(sum_invoice_total AS DOUBLE) AS sum_invoice_total,
       CAST(has_paid_invoice AS INTEGER) AS has_paid_invoice, CAST(has_overdue_invoice AS INTEGER) AS has_overdue_invoice,
       CAST(overdue_amount AS DOUBLE) AS overdue_amount, CAST(unpaid_invoice_amount AS DOUBLE) AS unpaid_invoice_amount,
       CAST(sent_quote_amount AS DOUBLE) AS sent_quote_amount, CAST(money_at_risk AS DOUBLE) AS money_at_risk
FROM js
