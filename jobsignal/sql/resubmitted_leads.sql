, w AS (
  SELECT account_id, job_id, job_key, customer_id, job_created_timestamp AS ts,
         list_distinct(regexp_extract_all(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), '[\p{L}\p{Nd}]+')) AS words
  FROM cj WHERE job_created_timestamp IS NOT NULL),
pairs AS (
  SELECT b.job_key, b.account_id, a.job_key AS first_job_key, a.ts AS first_ts, a.job_id AS first_id, (epoch_us(b.ts) - epoch_us(a.ts)) / 3600000000 AS hours_apart,
         len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)) AS every
  FROM w a JOIN w b ON a.account_id = b.account_id AND (a.ts < b.ts OR a.ts = b.ts AND a.job_id < b.job_id) AND epoch_us(b.ts) - epoch_us(a.ts) <= 14 * 86400000000
  WHERE len(a.words) > 0 AND len(b.words) > 0 AND coalesce(a.customer_id = b.customer_id, true))
SELECT job_key, account_id, first_job_key, hours_apart, shared / every AS similarity FROM pairs WHERE shared * 10 >= every * 7
QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY first_ts, first_id) = 1
