SELECT b.bucket_order, b.bucket, count(j.job_key) AS job_count
FROM (VALUES (1, '0-3d', -1, 3), (2, '4-7d', 3, 7), (3, '8-14d', 7, 14), (4, '15-30d', 14, 30),
             (5, '31-60d', 30, 60), (6, '61-90d', 60, 90), (7, '91-180d', 90, 180),
             (8, '181-365d', 180, 365), (9, '365d+', 365, 2147483647)) b(bucket_order, bucket, lo, hi)
LEFT JOIN js j ON j.days_since_last_job_event > b.lo AND j.days_since_last_job_event <= b.hi
GROUP BY b.bucket_order, b.bucket
