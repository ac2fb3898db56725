"""Streaming and incremental current state: final tables equal the batch
results, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsignal.functions import utc_day_number
from jobsignal.plans.incremental import job_state_table, merge_job_batch, merge_new_days
from jobsignal.queries import Triage
from jobsignal.sources.current import current_jobs
from jobsignal.sources.readers import read_source
from jobsignal.streaming import jobs as ST


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_by_load_day(df, folder, parts=3):
    """Write ``df`` as ``parts`` files ordered by load time (one per slice)."""
    col = "loaded_at" if "loaded_at" in df.columns else "ingested_at"
    # ntile over one ordered window is fine here: the test tables are tiny.
    tagged = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(col, "account_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        tagged.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, dest):
    """Link the files of finished slices into the stream's source folder."""
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, os.path.basename(p) + "-" + f))


def test_job_stream_restart_equals_current_jobs(spark, sf001):
    raw = read_source(spark, sf001, "job_changes")
    work = tempfile.mkdtemp(prefix="stream-jobs-")
    slices = _split_by_load_day(raw, os.path.join(work, "slices"))
    src = os.path.join(work, "source")
    root = os.path.join(work, "state")
    _stage(slices[:1], src)
    ST.stream_job_state(spark, src, root, max_files=1)  # stopped after the first slice
    _stage(slices[1:], src)
    out = ST.stream_job_state(spark, src, root, max_files=1)
    assert _set(out) == _set(current_jobs(raw))


def test_child_stream_equals_current_children(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-children-")
    sources = {name: os.path.join(sf001, f"{name}.parquet") for _, name, _ in ST.CHILD_LOGS}
    out = ST.stream_child_state(spark, sources, os.path.join(work, "state"))
    t = Triage.from_dir(spark, sf001)
    from jobsignal.sources import current as C
    exp = None
    for entity, df, idc, ts in (("quote", C.current_quotes(t.src.quote_changes), "quote_id", "last_quote_event_ts"),
                                ("invoice", C.current_invoices(t.src.invoice_changes), "invoice_id", "last_invoice_event_ts"),
                                ("appointment", C.current_appointments(t.src.appointment_changes), "appointment_id", "last_appt_event_ts"),
                                ("estimate", C.current_estimates(t.src.estimate_changes), "estimate_id", "last_estimate_event_ts")):
        e = df.select(F.lit(entity).alias("entity"), "account_id", F.col(idc).alias("child_id"), "job_id",
                      "entity_revision", F.col(ts).alias("last_event_ts"))
        exp = e if exp is None else exp.unionByName(e)
    assert _set(out) == _set(exp)


def test_action_dedup_restart_keeps_each_row_once(spark, sf001):
    raw = read_source(spark, sf001, "ui_actions")
    work = tempfile.mkdtemp(prefix="stream-actions-")
    slices = _split_by_load_day(raw, os.path.join(work, "slices"))
    src = os.path.join(work, "source")
    _stage(slices[:2], src)
    ST.stream_ui_dedup(spark, src, os.path.join(work, "state"), max_files=1)
    _stage(slices[2:], src)
    out = ST.stream_ui_dedup(spark, src, os.path.join(work, "state"), max_files=1)
    assert _set(out) == _set(raw.distinct())


def test_engagement_stream_matches_batch_features(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-eng-")
    t = Triage.from_dir(spark, sf001)
    out = ST.stream_engagement(spark, os.path.join(sf001, "ui_actions.parquet"), t.src.cohort_members,
                               os.path.join(work, "state"))
    got = {r["account_id"]: r for r in out.collect()}
    for r in t.fe_account.collect():
        g = got[r["account_id"]]
        assert g["fe_total_action_count"] == r["fe_total_action_count"]
        assert g["fe_distinct_action_categories"] == r["fe_distinct_action_categories"]
        assert abs(g["fe_action_velocity"] - r["fe_action_velocity"]) < 1e-12
        assert g["fe_days_since_last_action"] == r["fe_days_since_last_action"]


def test_actions_out_of_ingest_order_are_kept_once(spark):
    """Files arrive newest first, with copies in later files; the rows are made up."""
    at = lambda day: f"timestamp'2026-01-{day:02d} 10:00:00'"
    files = [[("a", 25), ("b", 25), ("a", 25)], [("a", 3), ("b", 25)], [("c", 1), ("a", 3), (None, 14)]]
    work = tempfile.mkdtemp(prefix="stream-late-")
    src = os.path.join(work, "source")
    os.makedirs(src)
    rows = []
    for i, part in enumerate(files):
        sql = " union all ".join(
            f"select {f'{k!r}' if k else 'null'} account_id, {at(d)} action_timestamp, date'2026-01-01' action_date, "
            f"'e' event_name, 'Note Added' action_category, {at(d)} ingested_at" for k, d in part)
        df = spark.sql(sql)
        rows.append(df)
        df.coalesce(1).write.parquet(os.path.join(work, f"part{i}"))
    for i in range(3):
        _stage([os.path.join(work, f"part{i}")], src)
        out = ST.stream_ui_dedup(spark, src, os.path.join(work, "state"), max_files=1)
    want = rows[0].union(rows[1]).union(rows[2]).distinct()
    assert _set(out) == _set(want.select(*ST.UI_COLUMNS)) and out.count() == 5
    ST.add_new_actions(rows[1], os.path.join(work, "state", "actions"))  # a batch that is replayed
    assert ST.written_actions(spark, os.path.join(work, "state", "actions")).count() == 5


def test_merge_order_replay_and_compaction_change_nothing(spark, sf001):
    raw = read_source(spark, sf001, "job_changes")
    exp = _set(current_jobs(raw))
    table = job_state_table(spark, tempfile.mkdtemp(prefix="merge-"))
    even = utc_day_number("loaded_at") % 2 == 0
    for rows in (raw.where(~even), raw.where(even), raw.where(~even)):
        merge_job_batch(table, rows)
    assert _set(table.read()) == exp
    table.compact()
    assert len(table.parts()[1]) == 1 and _set(table.read()) == exp
    merge_job_batch(table, raw)
    assert len(table.parts()[1]) == 2 and _set(table.read()) == exp


def test_a_second_load_on_the_same_day_is_merged(spark, sf001):
    raw = read_source(spark, sf001, "job_changes")
    day = raw.agg(F.max(utc_day_number("loaded_at"))).first()[0]
    late = (utc_day_number("loaded_at") == day) & (F.xxhash64("account_id", "job_id", "entity_revision") % 2 == 0)
    assert raw.where(late).count() > 0
    root = tempfile.mkdtemp(prefix="merge-day-")
    merge_new_days(spark, raw.where(~late), root)
    assert _set(merge_new_days(spark, raw, root)) == _set(current_jobs(raw))


def test_an_earlier_day_that_arrives_second_is_merged(spark, sf001):
    raw = read_source(spark, sf001, "job_changes")
    day = utc_day_number("loaded_at")
    middle = raw.agg(F.percentile_approx(day, 0.5)).first()[0]
    undated = F.xxhash64("account_id", "job_id", "entity_revision") % 10 == 0
    raw = raw.withColumn("loaded_at", F.when(~undated, F.col("loaded_at")))
    root = tempfile.mkdtemp(prefix="merge-earlier-")
    merge_new_days(spark, raw.where(day > middle), root)
    assert _set(merge_new_days(spark, raw, root)) == _set(current_jobs(raw))
    stored = job_state_table(spark, root).rows().count()
    merge_new_days(spark, raw, root)
    assert job_state_table(spark, root).rows().count() == stored


def test_a_replaced_export_is_read_again(spark, sf001):
    """Each source is one file that a fuller export of the same name replaces."""
    work = tempfile.mkdtemp(prefix="stream-replaced-")
    names = ("job_changes", "quote_changes", "invoice_changes", "appointment_changes", "estimate_changes", "ui_actions")
    whole = {n: read_source(spark, sf001, n) for n in names}
    paths = {n: os.path.join(work, f"{n}.parquet") for n in names}

    def export(part: int) -> None:
        for n, rows in whole.items():
            new = os.path.join(work, f"{n}-{part}")
            rows.where(F.xxhash64("account_id", "entity_revision" if "entity_revision" in rows.columns else "event_name") % 2 <= part).coalesce(1).write.parquet(new)
            os.replace(next(os.path.join(new, f) for f in os.listdir(new) if f.endswith(".parquet")), paths[n])

    cohort = read_source(spark, sf001, "cohort_members")
    for part in (0, 1):
        export(part)
        jobs = ST.stream_job_state(spark, paths["job_changes"], os.path.join(work, "jobs"))
        children = ST.stream_child_state(spark, paths, os.path.join(work, "children"))
        actions = ST.stream_ui_dedup(spark, paths["ui_actions"], os.path.join(work, "actions"))
        engagement = ST.stream_engagement(spark, paths["ui_actions"], cohort, os.path.join(work, "engagement"))
        figures = {r["account_id"]: r["fe_total_action_count"] for r in engagement.collect()}
    assert _set(jobs) == _set(current_jobs(whole["job_changes"]))
    assert _set(actions) == _set(whole["ui_actions"].distinct())
    assert _set(children) == _set(ST.stream_child_state(spark, {n: os.path.join(sf001, f"{n}.parquet") for n in names}, os.path.join(work, "fresh")))
    assert figures == {r["account_id"]: r["fe_total_action_count"] for r in Triage.from_dir(spark, sf001).fe_account.collect()}
