-- Shared CTEs over the raw tables (DuckDB dialect), written from the job definitions:
--   cur_*          current revision of every entity (highest entity_revision per key)
--   cj, coh_*      current jobs, children and distinct actions of cohort accounts
--   aq ai aa ae    children attached to a cohort job (same account_id and job_id)
--   qa ia apa ea   per-job facts of each child type; js0 / js / jsi the job state
--   labels*        first matching triage rule, category and reason text
--   noisy*         seeded label noise; split the 70/30 stratified split
--   fixture        deterministic stand-in scores; feat / actions the action flags and rules
--   fe_acc         per-account front-end engagement
-- Ages are floor((as-of - t) / 1 day) with as-of 2026-03-23 00:00 UTC (epoch 1774224000000000 us).
WITH
cm AS (SELECT DISTINCT account_id FROM cohort_members),
cur_jobs AS (
  SELECT account_id || '|' || CAST(job_id AS VARCHAR) AS job_key, entity_id, account_id, job_id, job_title,
         job_description, job_created_timestamp, lead_source, lead_id, status, customer_id, customer_source,
         last_job_event_ts, last_job_event_type, entity_revision
  FROM job_changes
  QUALIFY row_number() OVER (PARTITION BY account_id, job_id ORDER BY entity_revision DESC) = 1),
cur_quotes AS (
  SELECT account_id, quote_id, job_id, account_id || '|' || CAST(job_id AS VARCHAR) AS job_key,
         issued_timestamp, valid_until_timestamp, is_approved, is_deleted, total, quote_status, is_finalized,
         job_is_demo, last_quote_event_ts, entity_revision
  FROM quote_changes
  QUALIFY row_number() OVER (PARTITION BY account_id, quote_id ORDER BY entity_revision DESC) = 1),
cur_invoices AS (
  SELECT account_id, invoice_id, job_id, account_id || '|' || CAST(job_id AS VARCHAR) AS job_key,
         issued_timestamp, paid_timestamp, due_timestamp, total, invoice_status, is_finalized, is_overdue,
         invoice_type, last_invoice_event_ts, entity_revision
  FROM invoice_changes
  QUALIFY row_number() OVER (PARTITION BY account_id, invoice_id ORDER BY entity_revision DESC) = 1),
cur_appointments AS (
  SELECT account_id, appointment_id, job_id, account_id || '|' || CAST(job_id AS VARCHAR) AS job_key,
         start_date, end_date, created_date, job_is_demo, last_appt_event_ts, last_appt_event_type, entity_revision
  FROM appointment_changes
  QUALIFY row_number() OVER (PARTITION BY account_id, appointment_id ORDER BY entity_revision DESC) = 1),
cur_estimates AS (
  SELECT account_id, estimate_id, job_id, account_id || '|' || CAST(job_id AS VARCHAR) AS job_key,
         estimate_job_description, cost, duration, estimate_created_ts, estimate_updated_ts, job_is_demo,
         last_estimate_event_ts, last_estimate_event_type, entity_revision
  FROM estimate_changes
  QUALIFY row_number() OVER (PARTITION BY account_id, estimate_id ORDER BY entity_revision DESC) = 1),
cj AS (SELECT * FROM cur_jobs WHERE account_id IN (SELECT account_id FROM cm)),
coh_quotes AS (SELECT * FROM cur_quotes WHERE account_id IN (SELECT account_id FROM cm)),
coh_invoices AS (SELECT * FROM cur_invoices WHERE account_id IN (SELECT account_id FROM cm)),
coh_appointments AS (SELECT * FROM cur_appointments WHERE account_id IN (SELECT account_id FROM cm)),
coh_estimates AS (SELECT * FROM cur_estimates WHERE account_id IN (SELECT account_id FROM cm)),
coh_actions AS (SELECT DISTINCT * FROM ui_actions WHERE account_id IN (SELECT account_id FROM cm)),
aq AS (SELECT q.*, lower(trim(coalesce(q.quote_status, ''))) AS st,
              CAST(floor((1774224000000000 - epoch_us(coalesce(q.issued_timestamp, q.last_quote_event_ts))) / 86400000000.0) AS INTEGER) AS age
       FROM coh_quotes q WHERE EXISTS (SELECT 1 FROM cj WHERE cj.account_id = q.account_id AND cj.job_id = q.job_id)),
ai AS (SELECT i.*, lower(trim(coalesce(i.invoice_status, ''))) AS st
       FROM coh_invoices i WHERE EXISTS (SELECT 1 FROM cj WHERE cj.account_id = i.account_id AND cj.job_id = i.job_id)),
aa AS (SELECT a.* FROM coh_appointments a WHERE EXISTS (SELECT 1 FROM cj WHERE cj.account_id = a.account_id AND cj.job_id = a.job_id)),
ae AS (SELECT e.* FROM coh_estimates e WHERE EXISTS (SELECT 1 FROM cj WHERE cj.account_id = e.account_id AND cj.job_id = e.job_id)),
qa AS (
  SELECT account_id, job_id, count(*) AS quote_count,
         bool_or(st IN ('sent', 'issued')) AS has_sent_quote,
         bool_or(st IN ('draft', 'created')) AS has_draft_quote,
         bool_or(coalesce(is_approved, false)) AS has_approved_quote,
         bool_or(st IN ('sent', 'issued', 'approved', 'rejected')) AS has_ever_sent_quote,
         max(total) AS max_quote_total, sum(total) AS sum_quote_total,
         sum(CASE WHEN st IN ('sent', 'issued') AND NOT coalesce(is_approved, false) THEN coalesce(total, 0) ELSE 0 END) AS sent_quote_amount,
         max(last_quote_event_ts) AS last_quote_event_ts,
         max(CASE WHEN st IN ('sent', 'issued', 'approved', 'rejected') THEN issued_timestamp END) AS last_quote_sent_ts,
         count(*) FILTER (WHERE st IN ('sent', 'issued') AND NOT coalesce(is_approved, false) AND NOT coalesce(is_deleted, false)) AS open_quote_count,
         arg_min(age, quote_id) FILTER (WHERE st IN ('sent', 'issued') AND NOT coalesce(is_approved, false) AND NOT coalesce(is_deleted, false) AND age BETWEEN 3 AND 14) AS warm_quote_age,
         arg_min(age, quote_id) FILTER (WHERE st IN ('sent', 'issued') AND NOT coalesce(is_approved, false) AND NOT coalesce(is_deleted, false) AND age BETWEEN 15 AND 60) AS stale_quote_age,
         bool_or(coalesce(job_is_demo, false)) AS quote_is_demo
  FROM aq GROUP BY account_id, job_id),
ia AS (
  SELECT account_id, job_id, count(*) AS invoice_count,
         bool_or(st IN ('sent', 'issued', 'overdue')) AS has_sent_invoice,
         bool_or(st IN ('draft', 'created')) AS has_draft_invoice,
         bool_or(st = 'paid' OR paid_timestamp IS NOT NULL) AS has_settled_invoice,
         bool_or(paid_timestamp IS NOT NULL) AS has_paid_invoice,
         bool_or(coalesce(is_overdue, false)) AS has_overdue_invoice,
         max(total) AS max_invoice_total, sum(total) AS sum_invoice_total,
         sum(CASE WHEN coalesce(is_overdue, false) THEN total END) AS overdue_amount,
         sum(CASE WHEN st IN ('sent', 'issued', 'overdue') AND paid_timestamp IS NULL THEN coalesce(total, 0) ELSE 0 END) AS unpaid_invoice_amount,
         max(last_invoice_event_ts) AS last_invoice_event_ts
  FROM ai GROUP BY account_id, job_id),
apa AS (
  SELECT account_id, job_id, count(*) AS appointment_count,
         bool_or(lower(coalesce(last_appt_event_type, '')) LIKE '%completed%') AS has_completed_appointment,
         bool_or(coalesce(start_date > TIMESTAMPTZ '2026-03-23 00:00:00+00', false)) AS has_future_appointment,
         bool_or(coalesce(job_is_demo, false)) AS appointment_is_demo,
         max(last_appt_event_ts) AS last_appt_event_ts
  FROM aa GROUP BY account_id, job_id),
ea AS (
  SELECT account_id, job_id, count(*) AS estimate_count,
         bool_or(coalesce(job_is_demo, false)) AS estimate_is_demo,
         max(last_estimate_event_ts) AS last_estimate_event_ts
  FROM ae GROUP BY account_id, job_id),
js0 AS (
  SELECT j.*,
         coalesce(qa.quote_count, 0) AS quote_count, coalesce(ia.invoice_count, 0) AS invoice_count,
         coalesce(apa.appointment_count, 0) AS appointment_count, coalesce(ea.estimate_count, 0) AS estimate_count,
         coalesce(qa.open_quote_count, 0) AS open_quote_count,
         coalesce(qa.has_sent_quote, false) AS has_sent_quote, coalesce(qa.has_draft_quote, false) AS has_draft_quote,
         coalesce(qa.has_approved_quote, false) AS has_approved_quote,
         coalesce(qa.has_ever_sent_quote, false) AS has_ever_sent_quote,
         coalesce(ia.has_sent_invoice, false) AS has_sent_invoice, coalesce(ia.has_draft_invoice, false) AS has_draft_invoice,
         coalesce(ia.has_settled_invoice, false) AS has_settled_invoice,
         coalesce(ia.has_paid_invoice, false) AS has_paid_invoice,
         coalesce(ia.has_overdue_invoice, false) AS has_overdue_invoice,
         coalesce(apa.has_completed_appointment, false) AS has_completed_appointment,
         coalesce(apa.has_future_appointment, false) AS has_future_appointment,
         coalesce(qa.quote_is_demo, false) OR coalesce(apa.appointment_is_demo, false) OR coalesce(ea.estimate_is_demo, false) AS child_is_demo,
         coalesce(qa.max_quote_total, 0) AS max_quote_total, coalesce(qa.sum_quote_total, 0) AS sum_quote_total,
         coalesce(qa.sent_quote_amount, 0) AS sent_quote_amount,
         coalesce(ia.max_invoice_total, 0) AS max_invoice_total, coalesce(ia.sum_invoice_total, 0) AS sum_invoice_total,
         coalesce(ia.overdue_amount, 0) AS overdue_amount, coalesce(ia.unpaid_invoice_amount, 0) AS unpaid_invoice_amount,
         qa.warm_quote_age, qa.stale_quote_age, qa.last_quote_sent_ts,
         greatest(j.last_job_event_ts, qa.last_quote_event_ts, ia.last_invoice_event_ts, apa.last_appt_event_ts, ea.last_estimate_event_ts) AS last_activity_ts,
         lower(trim(coalesce(j.status, ''))) AS s,
         lower(coalesce(j.job_title, '') || ' ' || coalesce(j.job_description, '')) AS txt
  FROM cj j
  LEFT JOIN qa USING (account_id, job_id) LEFT JOIN ia USING (account_id, job_id)
  LEFT JOIN apa USING (account_id, job_id) LEFT JOIN ea USING (account_id, job_id)),
js AS (
  SELECT *,
         CAST(floor((1774224000000000 - epoch_us(job_created_timestamp)) / 86400000000.0) AS INTEGER) AS days_since_created,
         CAST(floor((1774224000000000 - epoch_us(last_job_event_ts)) / 86400000000.0) AS INTEGER) AS days_since_last_job_event,
         CAST(floor((1774224000000000 - epoch_us(last_activity_ts)) / 86400000000.0) AS INTEGER) AS days_since_last_activity,
         CAST(floor((1774224000000000 - epoch_us(last_quote_sent_ts)) / 86400000000.0) AS INTEGER) AS days_since_quote_sent,
         (quote_count + invoice_count + appointment_count + estimate_count) > 0 AS is_engaged,
         unpaid_invoice_amount + sent_quote_amount AS money_at_risk,
         child_is_demo OR txt LIKE '%demo%' OR txt LIKE '%test%' AS is_demo,
         (contains(txt, 'leak') OR contains(txt, 'flooding') OR contains(txt, 'urgent') OR contains(txt, 'asap')
          OR contains(txt, 'broken') OR contains(txt, 'no hot water') OR contains(txt, 'safety')
          OR contains(txt, 'emergency') OR contains(txt, 'burst') OR contains(txt, 'flood')
          OR contains(txt, 'damage') OR contains(txt, 'dangerous')) AS has_emergency_language,
         CASE WHEN s IN ('done', 'work completed', 'invoiced', 'completed') OR has_completed_appointment THEN 'yes'
              WHEN appointment_count = 0 AND s IN ('new', 'quoted', 'confirmed', '') THEN 'no'
              ELSE 'unclear' END AS work_done
  FROM js0),
jsi AS (
  SELECT *, coalesce(days_since_last_activity, days_since_created, 999) AS idle_days FROM js),
labels AS (
  SELECT account_id, job_id, job_key, money_at_risk, is_demo, is_engaged,
    CASE
      WHEN is_demo THEN 1
      WHEN s IN ('cancelled', 'canceled') THEN 2
      WHEN has_settled_invoice AND NOT has_overdue_invoice AND NOT has_sent_invoice THEN 3
      WHEN has_overdue_invoice AND work_done = 'yes' THEN 4
      WHEN work_done = 'yes' AND invoice_count = 0 THEN 5
      WHEN has_emergency_language AND days_since_created IS NOT NULL AND days_since_created < 14
           AND s NOT IN ('done', 'completed', 'cancelled', 'canceled', 'invoiced') THEN 6
      WHEN warm_quote_age IS NOT NULL THEN 7
      WHEN has_approved_quote AND appointment_count = 0 AND invoice_count = 0 THEN 8
      WHEN has_overdue_invoice AND work_done <> 'yes' AND idle_days BETWEEN 14 AND 60 THEN 9
      WHEN has_draft_quote AND NOT has_sent_quote THEN 10
      WHEN stale_quote_age IS NOT NULL THEN 11
      WHEN s = 'confirmed' AND appointment_count = 0 THEN 12
      WHEN has_draft_invoice AND NOT has_sent_invoice THEN 13
      WHEN is_engaged AND idle_days BETWEEN 14 AND 60
           AND s NOT IN ('done', 'completed', 'cancelled', 'canceled', 'invoiced', 'paid') THEN 14
      WHEN estimate_count > 0 AND quote_count = 0 THEN 15
      WHEN idle_days >= 60 AND s NOT IN ('done', 'completed', 'cancelled', 'canceled', 'paid') THEN 16
      WHEN NOT is_engaged AND days_since_created IS NOT NULL AND days_since_created >= 30
           AND s NOT IN ('done', 'completed', 'cancelled', 'canceled') THEN 17
      WHEN s IN ('done', 'completed', 'invoiced', 'paid') THEN 18
      ELSE 19 END AS v1_rule,
    warm_quote_age, stale_quote_age, idle_days, days_since_created
  FROM jsi),
labels2 AS (
  SELECT *,
    CASE WHEN v1_rule IN (4, 5, 6, 7, 8) THEN 'Urgent'
         WHEN v1_rule BETWEEN 9 AND 15 THEN 'Require Follow Up'
         WHEN v1_rule IN (16, 17) THEN 'Cold' ELSE 'NoAction' END AS v1_category,
    CASE v1_rule
      WHEN 1 THEN 'Demo or test job' WHEN 2 THEN 'Job cancelled' WHEN 3 THEN 'Fully paid'
      WHEN 4 THEN 'Overdue invoice, work completed' WHEN 5 THEN 'Work done, no invoice'
      WHEN 6 THEN 'Emergency language, recent job'
      WHEN 7 THEN 'Quote sent ' || warm_quote_age || 'd ago, warm lead'
      WHEN 8 THEN 'Approved quote, no appointment/invoice'
      WHEN 9 THEN 'Overdue invoice, work status unclear' WHEN 10 THEN 'Draft quote never sent'
      WHEN 11 THEN 'Quote sent ' || stale_quote_age || 'd ago, no response'
      WHEN 12 THEN 'Confirmed, no appointment' WHEN 13 THEN 'Draft invoice not sent'
      WHEN 14 THEN 'Active job quiet ' || idle_days || 'd'
      WHEN 15 THEN 'Estimate exists, no quote created'
      WHEN 16 THEN 'Inactive ' || idle_days || 'd'
      WHEN 17 THEN 'Ghost lead, ' || days_since_created || 'd old'
      WHEN 18 THEN 'Job complete' ELSE 'Insufficient data' END AS v1_reasoning
  FROM labels),
noisy AS (
  SELECT *,
    CAST(('0x' || substr(md5('noise0|' || job_key), 1, 8)) AS UBIGINT) % 100 < 12 AS is_chosen,
    CASE v1_category WHEN 'NoAction' THEN 0 WHEN 'Cold' THEN 1 WHEN 'Require Follow Up' THEN 2 ELSE 3 END AS code
  FROM labels2),
noisy2 AS (
  SELECT *, CAST(CASE WHEN is_chosen THEN least(3, greatest(0, code +
           CASE WHEN CAST(('0x' || substr(md5('step0|' || job_key), 1, 8)) AS UBIGINT) % 2 = 1 THEN 1 ELSE -1 END))
           ELSE code END AS INTEGER) AS target
  FROM noisy),
noisy3 AS (
  SELECT *, CASE target WHEN 0 THEN 'NoAction' WHEN 1 THEN 'Cold' WHEN 2 THEN 'Require Follow Up' ELSE 'Urgent' END AS noisy_category
  FROM noisy2),
split AS (
  SELECT *, row_number() OVER (PARTITION BY noisy_category
              ORDER BY CAST(('0x' || substr(md5('split42|' || job_key), 1, 8)) AS UBIGINT), job_key)
            <= floor(0.3 * count(*) OVER (PARTITION BY noisy_category) + 0.5) AS in_test
  FROM noisy3),
fw AS (
  SELECT *,
    CAST(4 * (1 + CAST(('0x' || substr(md5('score0|' || job_key), 1, 8)) AS UBIGINT) % 100) + 0 + CASE WHEN target = 0 THEN 200 ELSE 0 END AS DOUBLE) AS w0,
    CAST(4 * (1 + CAST(('0x' || substr(md5('score1|' || job_key), 1, 8)) AS UBIGINT) % 100) + 1 + CASE WHEN target = 1 THEN 200 ELSE 0 END AS DOUBLE) AS w1,
    CAST(4 * (1 + CAST(('0x' || substr(md5('score2|' || job_key), 1, 8)) AS UBIGINT) % 100) + 2 + CASE WHEN target = 2 THEN 200 ELSE 0 END AS DOUBLE) AS w2,
    CAST(4 * (1 + CAST(('0x' || substr(md5('score3|' || job_key), 1, 8)) AS UBIGINT) % 100) + 3 + CASE WHEN target = 3 THEN 200 ELSE 0 END AS DOUBLE) AS w3
  FROM split),
fixture AS (
  SELECT job_key, account_id, job_id, noisy_category AS v1_category, target, in_test,
    CASE WHEN w0 >= greatest(w1, w2, w3) THEN 'NoAction' WHEN w1 >= greatest(w2, w3) THEN 'Cold'
         WHEN w2 >= w3 THEN 'Require Follow Up' ELSE 'Urgent' END AS predicted_category,
    w0 / (w0 + w1 + w2 + w3) AS prob_null, w1 / (w0 + w1 + w2 + w3) AS prob_cold,
    w2 / (w0 + w1 + w2 + w3) AS prob_followup, w3 / (w0 + w1 + w2 + w3) AS prob_urgent,
    greatest(w0, w1, w2, w3) / (w0 + w1 + w2 + w3) AS confidence
  FROM fw),
feat AS (
  SELECT job_key, account_id, job_id, status, s,
    CAST(quote_count > 0 AS INTEGER) AS has_quote, CAST(invoice_count > 0 AS INTEGER) AS has_invoice,
    CAST(appointment_count > 0 AS INTEGER) AS has_appointment, CAST(estimate_count > 0 AS INTEGER) AS has_estimate,
    CAST(is_engaged AS INTEGER) AS has_any_entity,
    CAST(has_approved_quote AS INTEGER) AS has_approved_quote, CAST(has_paid_invoice AS INTEGER) AS has_paid_invoice,
    CAST(has_overdue_invoice AS INTEGER) AS has_overdue_invoice,
    CAST(has_draft_quote AS INTEGER) AS has_draft_quote, CAST(has_sent_quote AS INTEGER) AS has_sent_quote,
    CAST(has_draft_invoice AS INTEGER) AS has_draft_invoice, CAST(has_sent_invoice AS INTEGER) AS has_sent_invoice,
    CAST(has_emergency_language AS INTEGER) AS has_emergency_language,
    CAST(s IN ('done', 'work completed', 'invoiced', 'completed') AS INTEGER) AS status_indicates_done,
    CAST(s = 'confirmed' AS INTEGER) AS status_is_confirmed,
    CAST(has_future_appointment AS INTEGER) AS has_future_appointment,
    CAST(s IN ('done', 'work completed', 'invoiced', 'completed') AND invoice_count = 0 AS INTEGER) AS work_done_no_invoice,
    CAST(has_approved_quote AND appointment_count = 0 AND invoice_count = 0 AS INTEGER) AS approved_no_next_step,
    CAST(estimate_count > 0 AND quote_count = 0 AS INTEGER) AS estimate_no_quote,
    CAST(has_draft_quote AND NOT has_sent_quote AS INTEGER) AS draft_quote_unsent,
    CAST(has_draft_invoice AND NOT has_sent_invoice AS INTEGER) AS draft_invoice_unsent,
    CASE WHEN has_paid_invoice THEN 6 WHEN invoice_count > 0 THEN 5 WHEN appointment_count > 0 THEN 4
         WHEN has_approved_quote THEN 3 WHEN quote_count > 0 THEN 2 WHEN estimate_count > 0 THEN 1 ELSE 0 END AS lifecycle_stage,
    CAST(estimate_count > 0 AS INTEGER) + CAST(quote_count > 0 AS INTEGER) + CAST(days_since_quote_sent IS NOT NULL AS INTEGER)
      + CAST(has_approved_quote AS INTEGER) + CAST(appointment_count > 0 AS INTEGER) + CAST(invoice_count > 0 AS INTEGER)
      + CAST(has_paid_invoice AS INTEGER) AS completeness_score,
    quote_count + invoice_count + appointment_count + estimate_count AS total_entity_count,
    CAST(money_at_risk AS DOUBLE) AS money_at_risk,
    days_since_created, days_since_last_activity
  FROM js),
actions AS (
  SELECT f.job_key, f.account_id, f.job_id, x.predicted_category,
    CASE WHEN x.predicted_category = 'NoAction' THEN NULL
         WHEN has_overdue_invoice = 1 THEN 'ChasePayment' WHEN work_done_no_invoice = 1 THEN 'CreateInvoice'
         WHEN draft_invoice_unsent = 1 THEN 'SendInvoice' WHEN approved_no_next_step = 1 THEN 'BookAppointment'
         WHEN draft_quote_unsent = 1 THEN 'SendQuote' WHEN estimate_no_quote = 1 THEN 'CreateQuote'
         WHEN status_is_confirmed = 1 AND has_appointment = 0 THEN 'BookAppointment'
         WHEN has_sent_quote = 1 AND has_approved_quote = 0 THEN 'FollowUpQuote'
         WHEN has_quote = 0 AND x.predicted_category IN ('Urgent', 'Require Follow Up') THEN 'CreateQuote'
         ELSE 'ReviewJob' END AS next_action_type,
    CASE WHEN x.predicted_category = 'NoAction' THEN NULL
         WHEN has_overdue_invoice = 1 OR work_done_no_invoice = 1 OR draft_invoice_unsent = 1 THEN 'Invoice'
         WHEN approved_no_next_step = 1 THEN 'Appointment'
         WHEN draft_quote_unsent = 1 OR estimate_no_quote = 1 THEN 'Quote'
         WHEN status_is_confirmed = 1 AND has_appointment = 0 THEN 'Appointment'
         WHEN has_sent_quote = 1 AND has_approved_quote = 0 THEN 'Quote'
         WHEN has_quote = 0 AND x.predicted_category IN ('Urgent', 'Require Follow Up') THEN 'Quote'
         ELSE 'Job' END AS next_action_entity,
    CASE WHEN x.predicted_category = 'NoAction' THEN 'No action needed'
         WHEN has_overdue_invoice = 1 THEN 'Overdue invoice needs payment follow-up'
         WHEN work_done_no_invoice = 1 THEN 'Work completed but no invoice created'
         WHEN draft_invoice_unsent = 1 THEN 'Draft invoice exists but not sent'
         WHEN approved_no_next_step = 1 THEN 'Quote approved but no appointment booked'
         WHEN draft_quote_unsent = 1 THEN 'Draft quote exists but not sent'
         WHEN estimate_no_quote = 1 THEN 'Estimate sent but no quote created'
         WHEN status_is_confirmed = 1 AND has_appointment = 0 THEN 'Job confirmed but no appointment booked'
         WHEN has_sent_quote = 1 AND has_approved_quote = 0 THEN 'Quote sent but no response yet'
         WHEN has_quote = 0 AND x.predicted_category IN ('Urgent', 'Require Follow Up') THEN 'No quote exists — create one to progress the job'
         ELSE 'General review recommended' END AS next_action_reason
  FROM feat f JOIN fixture x USING (job_key)),
fe_acc AS (
  SELECT account_id, count(*) AS n, count(DISTINCT action_category) AS n_cat,
         min(action_date) AS first_date, max(action_date) AS last_date
  FROM coh_actions GROUP BY account_id)
