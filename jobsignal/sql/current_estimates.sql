SELECT * FROM cur_estimates
