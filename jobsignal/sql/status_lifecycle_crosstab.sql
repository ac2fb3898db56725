SELECT s AS status, lifecycle_stage, count(*) AS job_count FROM feat GROUP BY s, lifecycle_stage
