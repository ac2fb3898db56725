SELECT * FROM cur_jobs
