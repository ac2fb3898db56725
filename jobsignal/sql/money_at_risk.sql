SELECT job_key, account_id, job_id, CAST(unpaid_invoice_amount AS DECIMAL(18,2)) AS unpaid_invoice_amount,
       CAST(sent_quote_amount AS DECIMAL(18,2)) AS sent_quote_amount, CAST(money_at_risk AS DECIMAL(18,2)) AS money_at_risk
FROM js
