"""Distributed order statistics against brute force on rows built here,
including a group holding most rows, ties and nulls."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from jobsignal.operators.stats import approx_quantiles, consecutive_gaps, exact_quantiles, running_totals


def _frame(spark, seed=0):
    rng = np.random.default_rng(seed)
    g = np.where(rng.random(3000) < 0.7, "hot", rng.choice(["a", "b", "c"], 3000))
    v = rng.integers(0, 200, 3000).astype(float)
    v[rng.random(3000) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    return spark.createDataFrame(pdf.astype({"v": "float64"})).selectExpr("g", "nanvl(v, null) as v"), pdf


def test_running_totals_match_cumsum(spark):
    rows = [(g, float(i), 1) for g in ("x", "y") for i in range(200)] + [("z", float(i), 2) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, o double, n long")
    got = {(r["g"], r["o"]): r["n_cum"] for r in running_totals(df, ["g"], "o", ["n"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "o", "n"]).sort_values(["g", "o"])
    pdf["c"] = pdf.groupby("g")["n"].cumsum()
    assert got == {(g, o): c for g, o, c in zip(pdf.g, pdf.o, pdf.c)}


def test_ranks_of_mostly_equal_values_are_spread_over_tasks(spark):
    rows = [(0.0 if i % 10 else float(i), f"k{i:05d}", 1) for i in range(4000)]
    df = spark.createDataFrame(rows, "v double, k string, one int").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would be joined
    ranked = running_totals(df, [], ["v", "k"], ["one"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {k: i for i, (_, k, _) in enumerate(sorted(rows), 1)}
    assert {r["k"]: r["one_cum"] for r in ranked.collect()} == want
    files = [spark.read.parquet(f).count() for f in ranked.inputFiles()]
    assert len(files) > 4 and max(files) < 2 * 4000 / len(files)  # each is one window's rows


def test_exact_quantiles_match_numpy(spark):
    df, pdf = _frame(spark)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {(r["g"], r["quantile"]): (r["n_values"], r["value"])
           for r in exact_quantiles(df, "g", "v", probs, groups=["hot", "a", "b", "c", "none"]).collect()}
    for g in ["hot", "a", "b", "c"]:
        vals = pdf.loc[pdf.g == g, "v"].dropna().to_numpy()
        for p in probs:
            n, v = got[(g, p)]
            assert n == len(vals)
            assert v == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    assert got[("none", 0.5)] == (0, None)


def test_approx_quantiles_rank_bound(spark):
    df, pdf = _frame(spark, 1)
    got = approx_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()
    for r in got:
        vals = np.sort(pdf.loc[pdf.g == r["g"], "v"].dropna().to_numpy())
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], "left")
        hi = np.searchsorted(vals, r["value"], "right")
        target = r["quantile"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_consecutive_gaps_match_brute_force(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(3)
    rows = [("big", base + dt.timedelta(hours=int(h))) for h in rng.integers(0, 5000, 500)]
    rows += [("one", base), ("two", base), ("two", base + dt.timedelta(days=2)), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = {r["k"]: r for r in consecutive_gaps(df, ["k"], "ts").collect()}
    hours = np.sort([(t - base).total_seconds() / 3600 for k, t in rows if k == "big"])
    gaps = np.diff(hours) / 24
    assert got["big"]["n_events"] == 500
    assert got["big"]["max_gap_days"] == pytest.approx(gaps.max())
    assert got["big"]["mean_gap_days"] == pytest.approx(gaps.mean())
    assert got["one"]["mean_gap_days"] is None and got["two"]["max_gap_days"] == pytest.approx(2.0)
    assert "nul" not in got
