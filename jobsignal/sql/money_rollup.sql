, jobs AS (
  SELECT trade, cohort_name, account_id, unpaid_invoice_amount AS unpaid, sent_quote_amount AS quoted
  FROM js JOIN cohort_members USING (account_id)),
levels AS (
  SELECT 'total' AS level, NULL AS trade, NULL AS cohort_name, NULL AS account_id, count(*) AS n, coalesce(sum(unpaid), 0) AS unpaid, coalesce(sum(quoted), 0) AS quoted FROM jobs
  UNION ALL SELECT 'trade', trade, NULL, NULL, count(*), sum(unpaid), sum(quoted) FROM jobs GROUP BY trade
  UNION ALL SELECT 'cohort', NULL, cohort_name, NULL, count(*), sum(unpaid), sum(quoted) FROM jobs GROUP BY cohort_name
  UNION ALL SELECT 'trade_cohort', trade, cohort_name, NULL, count(*), sum(unpaid), sum(quoted) FROM jobs GROUP BY trade, cohort_name
  UNION ALL SELECT 'account', trade, cohort_name, account_id, count(*), sum(unpaid), sum(quoted) FROM jobs GROUP BY trade, cohort_name, account_id)
SELECT level, trade, cohort_name, account_id, n AS job_count, unpaid AS unpaid_invoice_amount, quoted AS sent_quote_amount, unpaid + quoted AS money_at_risk,
       (unpaid + quoted)::DOUBLE / nullif((SELECT unpaid + quoted FROM levels WHERE level = 'total'), 0)::DOUBLE AS share_of_total
FROM levels
