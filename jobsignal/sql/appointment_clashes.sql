, v AS (
  SELECT account_id, appointment_id, job_key, start_date, end_date FROM coh_appointments
  WHERE lower(trim(coalesce(last_appt_event_type, ''))) NOT IN ('cancelled', 'canceled') AND start_date < end_date),
met AS (
  SELECT a.*, b.appointment_id AS other, greatest(a.start_date, b.start_date) AS at
  FROM v a JOIN v b ON a.account_id = b.account_id AND a.start_date < b.end_date AND b.start_date < a.end_date)
SELECT account_id, appointment_id, job_key, start_date, end_date, count(*) - 1 AS clash_count,
       max((SELECT count(*) FROM v c WHERE c.account_id = met.account_id AND c.start_date <= met.at AND met.at < c.end_date)) AS most_at_once
FROM met GROUP BY account_id, appointment_id, job_key, start_date, end_date HAVING count(*) > 1
