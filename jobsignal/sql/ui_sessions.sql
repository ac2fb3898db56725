, dated AS (
  SELECT account_id, action_timestamp AS ts, action_category = 'Quote Sent' AS is_quote,
         coalesce(epoch_us(action_timestamp) - epoch_us(lag(action_timestamp) OVER (PARTITION BY account_id ORDER BY action_timestamp)) >= 1800000000, true) AS begins
  FROM coh_actions WHERE action_timestamp IS NOT NULL),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY account_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS number FROM dated),
quoted AS (SELECT *, min(ts) FILTER (WHERE is_quote) OVER (PARTITION BY account_id, number) AS quote_at FROM numbered)
SELECT account_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS action_count, count(*) FILTER (WHERE is_quote) AS quotes_sent,
       CASE WHEN any_value(quote_at) IS NOT NULL THEN count(*) FILTER (WHERE ts < quote_at) END AS actions_before_quote,
       (epoch_us(any_value(quote_at)) - epoch_us(min(ts))) / 1000000.0 AS seconds_to_quote
FROM quoted GROUP BY account_id, number
