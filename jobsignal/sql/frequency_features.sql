SELECT job_key, quote_count, invoice_count, appointment_count, estimate_count,
       quote_count + invoice_count + appointment_count + estimate_count AS total_entity_count
FROM js
