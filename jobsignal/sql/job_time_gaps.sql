, ev AS (
  SELECT account_id, job_id, job_created_timestamp AS ts FROM cj
  UNION ALL SELECT account_id, job_id, last_job_event_ts FROM cj
  UNION ALL SELECT account_id, job_id, last_quote_event_ts FROM aq
  UNION ALL SELECT account_id, job_id, last_invoice_event_ts FROM ai
  UNION ALL SELECT account_id, job_id, last_appt_event_ts FROM aa
  UNION ALL SELECT account_id, job_id, last_estimate_event_ts FROM ae),
g AS (SELECT account_id, job_id, ts,
             (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY account_id, job_id ORDER BY ts)) / 86400000000.0 AS gap
      FROM ev WHERE ts IS NOT NULL),
agg AS (SELECT account_id, job_id, count(*) AS n, avg(gap) AS mean_gap, max(gap) AS max_gap FROM g GROUP BY account_id, job_id)
SELECT js.job_key, js.account_id, js.job_id, js.days_since_created, CAST(coalesce(agg.n, 0) AS INTEGER) AS n_events,
       CASE WHEN agg.n >= 2 THEN agg.mean_gap END AS mean_gap_days, CASE WHEN agg.n >= 2 THEN agg.max_gap END AS max_gap_days
FROM js LEFT JOIN agg USING (account_id, job_id)
