SELECT * FROM cur_quotes
