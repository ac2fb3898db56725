"""Late rows replayed into stored decisions, against whole runs with and without them."""

from __future__ import annotations

import tempfile

from jobsignal import queries as Q
from jobsignal.operators import actions as A
from jobsignal.plans import backfill as BF
from jobsignal.session import prepare
from jobsignal.sources.versioned import LatestTable
from tests.rows import ago, bundle, job, quote


def whole_run(t: Q.Triage) -> dict:
    """Category and action of every job by the jobs that label and recommend, over all jobs."""
    t = t.written()
    actions = {r["job_key"]: r["next_action_type"] for r in A.recommend_next_action(t.fixture, t.st).collect()}
    return {r["job_key"]: (r["v1_category"], actions[r["job_key"]]) for r in t.labels.collect()}


def test_lists_every_job_that_whole_runs_disagree_on(spark, sf01):
    t = Q.Triage.from_dir(spark, sf01)
    old = whole_run(Q.Triage(t.spark, BF.without_late_rows(t.src, 14)))
    new = whole_run(t)
    want = {k: (*old.get(k, (None, None)), *v) for k, v in new.items() if k not in old or old[k] != v}
    got = BF.late_load_backfill(spark, sf01)
    assert {r["job_key"]: (r["old_category"], r["old_action_type"], r["new_category"], r["new_action_type"]) for r in got.collect()} == want
    assert any(v[0] is None for v in want.values()) and any(v[0] for v in want.values())
    assert BF.late_load_backfill(spark, sf01).count() == len(want)


def test_only_touched_jobs_are_written_and_a_replay_writes_nothing(spark):
    """Quote 2 moves from job 2 to job 3 by a late row; job 4 is known from a late row only."""
    late = dict(last_job_event_ts=ago(40), loaded_at=ago(20))
    src = bundle(spark, jobs=[job(job_id=k, loaded_at=ago(99)) for k in (1, 2, 3)] + [job(job_id=4, **late)],
                 quotes=[quote(job_id=1, quote_id=1, last_quote_event_ts=ago(5)), quote(job_id=2, quote_id=2, last_quote_event_ts=ago(5)),
                         quote(job_id=3, quote_id=2, rev=2, last_quote_event_ts=ago(30), loaded_at=ago(16))])
    t = Q.Triage(prepare(spark), src)
    table = LatestTable(t.spark, tempfile.mkdtemp(prefix="backfill-"), t.spark.createDataFrame([], BF.DECISION).schema, BF.KEY, "run")
    table.add(BF.decisions(Q.Triage(t.spark, BF.without_late_rows(src, 14))).selectExpr("*", "0L run"))
    assert {r["job_id"] for r in BF.touched_jobs(src, 14).collect()} == {2, 3, 4}
    for _ in range(2):
        BF.replay_late_rows(table, t, 14)
        assert {r["job_id"] for r in table.rows().where("run > 0").collect()} == {2, 3, 4}
        assert table.rows().count() == 6 and {r["job_key"] for r in BF.corrections(table).collect()} == {"ACC1|2", "ACC1|3", "ACC1|4"}
