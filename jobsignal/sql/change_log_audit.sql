, logs AS (
  SELECT 'job_changes' AS source, account_id, job_id AS id, entity_revision AS rev, loaded_at, is_last_entity_revision AS f, last_job_event_ts AS ts FROM job_changes
  UNION ALL SELECT 'quote_changes', account_id, quote_id, entity_revision, loaded_at, is_last_entity_revision, last_quote_event_ts FROM quote_changes
  UNION ALL SELECT 'invoice_changes', account_id, invoice_id, entity_revision, loaded_at, is_last_entity_revision, last_invoice_event_ts FROM invoice_changes
  UNION ALL SELECT 'appointment_changes', account_id, appointment_id, entity_revision, loaded_at, is_last_entity_revision, last_appt_event_ts FROM appointment_changes
  UNION ALL SELECT 'estimate_changes', account_id, estimate_id, entity_revision, loaded_at, is_last_entity_revision, last_estimate_event_ts FROM estimate_changes),
revs AS (SELECT DISTINCT source, account_id, id, rev, loaded_at, coalesce(f, false) AS f FROM logs),
tops AS (SELECT source, account_id, id, max(rev) AS top, count(*) AS n FROM revs GROUP BY ALL),
late AS (
  SELECT a.source, count(*) AS n FROM revs a
  WHERE EXISTS (SELECT 1 FROM revs b WHERE b.source = a.source AND b.account_id = a.account_id AND b.id = a.id AND b.rev > a.rev AND b.loaded_at < a.loaded_at)
  GROUP BY a.source),
flags AS (
  SELECT source, count(*) FILTER (rev = top AND NOT f) AS unflagged, count(*) FILTER (rev < top AND f) AS stale
  FROM revs JOIN tops USING (source, account_id, id) GROUP BY source)
SELECT l.source, count(*) AS rows_read, count(*) - (SELECT count(*) FROM revs r WHERE r.source = l.source) AS repeated_rows,
       (SELECT count(*) FROM tops t WHERE t.source = l.source) AS entities,
       (SELECT sum(top - n)::BIGINT FROM tops t WHERE t.source = l.source) AS missing_revisions,
       any_value(unflagged) AS unflagged_entities, any_value(stale) AS stale_flags,
       coalesce((SELECT n FROM late WHERE late.source = l.source), 0) AS overtaken_revisions,
       max((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000) AS max_load_lag_days
FROM logs l JOIN flags ON flags.source = l.source GROUP BY l.source
