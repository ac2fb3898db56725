SELECT * FROM cur_appointments
