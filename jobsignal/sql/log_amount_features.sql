SELECT job_key, ln(1 + greatest(CAST(max_quote_total AS DOUBLE), 0)) AS log_max_quote_total,
       ln(1 + greatest(CAST(sum_quote_total AS DOUBLE), 0)) AS log_sum_quote_total,
       ln(1 + greatest(CAST(max_invoice_total AS DOUBLE), 0)) AS log_max_invoice_total,
       ln(1 + greatest(CAST(sum_invoice_total AS DOUBLE), 0)) AS log_sum_invoice_total,
       ln(1 + greatest(CAST(money_at_risk AS DOUBLE), 0)) AS log_money_at_risk,
       ln(1 + greatest(CAST(overdue_amount AS DOUBLE), 0)) AS log_overdue_amount
FROM js
