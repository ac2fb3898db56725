SELECT * FROM cur_invoices
