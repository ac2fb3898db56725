, r AS (
SELECT job_key, CAST(days_since_created AS DOUBLE) AS days_since_created,
       CAST(days_since_last_job_event AS DOUBLE) AS days_since_last_job_event,
       CAST(days_since_last_activity AS DOUBLE) AS days_since_last_activity,
       CAST(days_since_quote_sent AS DOUBLE) AS days_since_quote_sent,
       CAST(CASE WHEN days_since_last_activity IS NULL OR days_since_last_activity < 0 THEN NULL
                 WHEN days_since_last_activity <= 3 THEN 1 WHEN days_since_last_activity <= 7 THEN 2
                 WHEN days_since_last_activity <= 14 THEN 3 WHEN days_since_last_activity <= 30 THEN 4
                 WHEN days_since_last_activity <= 60 THEN 5 WHEN days_since_last_activity <= 90 THEN 6
                 WHEN days_since_last_activity <= 180 THEN 7 WHEN days_since_last_activity <= 365 THEN 8
                 ELSE 9 END AS DOUBLE) AS staleness_bucket
FROM js),
m AS (SELECT median(days_since_created) AS a, median(days_since_last_job_event) AS b, median(days_since_last_activity) AS c,
             median(days_since_quote_sent) AS d, median(staleness_bucket) AS e FROM r)
SELECT job_key, coalesce(days_since_created, m.a) AS days_since_created,
       coalesce(days_since_last_job_event, m.b) AS days_since_last_job_event,
       coalesce(days_since_last_activity, m.c) AS days_since_last_activity,
       coalesce(days_since_quote_sent, m.d) AS days_since_quote_sent, coalesce(staleness_bucket, m.e) AS staleness_bucket
FROM r, m
