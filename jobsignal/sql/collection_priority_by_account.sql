, per AS (
  SELECT a.account_id, count(*) AS jobs,
         count(*) FILTER (WHERE a.next_action_type = 'ChasePayment') AS chase_payment_jobs,
         count(*) FILTER (WHERE a.next_action_type = 'SendInvoice') AS send_invoice_jobs,
         count(*) FILTER (WHERE a.next_action_type = 'CreateInvoice') AS create_invoice_jobs,
         count(*) FILTER (WHERE a.next_action_type = 'FollowUpQuote') AS follow_up_quote_jobs,
         CAST(coalesce(sum(js.money_at_risk), 0) AS DOUBLE) AS money_at_risk
  FROM actions a JOIN js USING (job_key)
  WHERE a.next_action_type IN ('ChasePayment', 'SendInvoice', 'CreateInvoice', 'FollowUpQuote')
  GROUP BY a.account_id)
SELECT row_number() OVER (ORDER BY money_at_risk DESC, account_id) AS rank, account_id, jobs, chase_payment_jobs,
       send_invoice_jobs, create_invoice_jobs, follow_up_quote_jobs, money_at_risk
FROM per
