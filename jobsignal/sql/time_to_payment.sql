, sent AS (SELECT account_id, invoice_id, min(issued_timestamp) AS sent_at FROM invoice_changes GROUP BY account_id, invoice_id),
waits AS (
  SELECT trade, coalesce(paid_timestamp <= TIMESTAMPTZ '2026-03-23 00:00:00+00', false) AS is_paid,
         greatest(0, floor((epoch_us(CASE WHEN paid_timestamp <= TIMESTAMPTZ '2026-03-23 00:00:00+00' THEN paid_timestamp ELSE TIMESTAMPTZ '2026-03-23 00:00:00+00' END)
                            - epoch_us(sent_at)) / 86400000000.0))::INT AS days
  FROM coh_invoices JOIN sent USING (account_id, invoice_id) JOIN cohort_members USING (account_id)
  WHERE sent_at <= TIMESTAMPTZ '2026-03-23 00:00:00+00'
    AND (coalesce(paid_timestamp <= TIMESTAMPTZ '2026-03-23 00:00:00+00', false) OR lower(trim(coalesce(invoice_status, ''))) <> 'paid')),
steps AS (
  SELECT trade, days, count(*) FILTER (WHERE is_paid) AS paid, (SELECT count(*) FROM waits o WHERE o.trade = w.trade AND o.days >= w.days) AS at_risk
  FROM waits w GROUP BY trade, days)
SELECT trade, days, at_risk, paid, product(1 - paid / at_risk::DOUBLE) OVER (PARTITION BY trade ORDER BY days) AS unpaid_share FROM steps WHERE paid > 0
