"""Folds, grouped metrics, model selection and backtests."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobsignal import queries as Q
from jobsignal.config import DEFAULT
from jobsignal.operators import history as H
from jobsignal.operators.metrics import quality_by
from jobsignal.operators.split import stratified_split, with_folds


def test_folds_hold_equal_parts_of_every_category(spark):
    rows = [(f"A|{k}", "Cold" if k < 40 else "Urgent" if k < 42 else "NoAction") for k in range(101)]
    folds = with_folds(spark.createDataFrame(rows, "job_key string, noisy_category string"), 3)
    assert folds.count() == 101
    per = {}
    for r in folds.groupBy("noisy_category", "fold").count().collect():
        per.setdefault(r["noisy_category"], []).append(r["count"])
    assert {c: sorted(n) for c, n in per.items()} == {"Cold": [13, 13, 14], "Urgent": [1, 1], "NoAction": [19, 20, 20]}


def test_split_flags_are_set_without_joining_rows_by_key(spark):
    """Made-up jobs: 101 of two categories, and one without a key."""
    rows = [(f"A|{k}", "Cold" if k < 41 else "Urgent") for k in range(101)] + [(None, "Urgent")]
    split = stratified_split(spark.createDataFrame(rows, "job_key string, noisy_category string"))
    got = {r["job_key"]: r["in_test"] for r in split.collect()}

    def place(key):
        return hashlib.md5(f"{DEFAULT.split_salt}|{key}".encode()).hexdigest()[:8], key

    cold = sorted((k for k, c in rows if c == "Cold"), key=place)
    assert [k for k in cold if got[k]] == cold[:int(DEFAULT.test_share * 41 + 0.5)]
    assert len(got) == 102 and got[None] is None
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stratified_split(spark.createDataFrame(rows, "job_key string, noisy_category string"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan


def test_metrics_per_group(spark):
    """Group a ranks three of four pairs right for both classes; group b has one class only."""
    rows = [("a", "Urgent", "Urgent", 0.1, 0.9), ("a", "Urgent", "Cold", 0.6, 0.4), ("a", "Cold", "Urgent", 0.5, 0.5),
            ("a", "Cold", "Cold", 0.9, 0.1), ("b", "Cold", "Urgent", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, v1_category string, predicted_category string, prob_cold double, prob_urgent double")
    df = df.withColumns({"prob_null": F.lit(0.0), "prob_followup": F.lit(0.0)})
    got = {r["g"]: tuple(r)[1:] for r in quality_by(df, ["g"]).collect()}
    assert got == {"a": (4, 0.5, 0.5, pytest.approx(0.75)), "b": (1, 1.0, 0.0, None)}


def test_months_cross_the_year():
    utc = timezone.utc
    assert H.month_starts(datetime(2026, 2, 23, tzinfo=utc), 3) == [datetime(2025, 12, 1, tzinfo=utc), datetime(2026, 1, 1, tzinfo=utc), datetime(2026, 2, 1, tzinfo=utc)]


def test_backtest_covers_every_job_of_the_tested_run(spark, sf001):
    rows = Q.backtest_model(spark, sf001, months=1).collect()
    assert {(r["tested_at"], r["job_group"]) for r in rows} == {(date(2026, 3, 1), "seen"), (date(2026, 3, 1), "new")}
    now = Q.as_of(Q.Triage.from_dir(spark, sf001), datetime(2026, 3, 1, tzinfo=timezone.utc))
    assert sum(r["n_test"] for r in rows) == now.cur.jobs.count()
    seen = next(r for r in rows if r["job_group"] == "seen")
    assert seen["n_test"] == seen["n_train"] and seen["accuracy"] > seen["commonest_share"]


def test_backtest_without_earlier_jobs(spark):
    rows = H.backtest_report(spark, [], {date(2026, 1, 1): 0}).collect()
    assert {tuple(r)[1:] for r in rows} == {("seen", 0, 0, None, None, None), ("new", 0, 0, None, None, None)}
