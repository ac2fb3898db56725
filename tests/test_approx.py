"""Approximate quantile jobs: each value is an actual value ranked within 1%
of the exact rank, values rise with the level, and counts are exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobsignal.operators.profile import amounts
from jobsignal.queries import (Triage, approx_account_activity_quantiles, approx_amount_quantiles,
                               approx_median_impute, recency_features)


def _rank_ok(vals: np.ndarray, value: float, p: float) -> bool:
    n = len(vals)
    lo = np.searchsorted(vals, value, "left")
    hi = np.searchsorted(vals, value, "right")
    return value in set(vals.tolist()) and lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_amounts(spark, odd):
    got = approx_amount_quantiles(spark, odd).collect()
    t = Triage.from_dir(spark, odd)
    pdf = amounts(t.cur).toPandas()
    for entity in ("quote", "invoice"):
        vals = np.sort(pdf.loc[pdf.entity == entity, "total"].dropna().astype(float).to_numpy())
        rows = sorted((r for r in got if r["entity"] == entity), key=lambda r: r["quantile"])
        assert len(rows) == 8 and all(r["n_values"] == len(vals) for r in rows)
        assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
        for r in rows:
            assert _rank_ok(vals, r["value"], r["quantile"])


def test_approx_activity(spark, odd):
    got = approx_account_activity_quantiles(spark, odd).collect()
    t = Triage.from_dir(spark, odd)
    n = np.sort(t.cur.fe_actions.groupBy("account_id").count().toPandas()["count"].to_numpy().astype(float))
    assert all(r["active_accounts"] == len(n) for r in got)
    for r in got:
        assert _rank_ok(n, r["value"], r["quantile"])


def test_approx_impute_changes_only_nulls(spark, odd):
    before = {r["job_key"]: r for r in recency_features(spark, odd).collect()}
    after = {r["job_key"]: r for r in approx_median_impute(spark, odd).collect()}
    assert before.keys() == after.keys()
    for col in ("days_since_created", "days_since_last_activity", "days_since_quote_sent"):
        fills = set()
        vals = np.sort([r[col] for r in before.values() if r[col] is not None])
        for k, r in before.items():
            if r[col] is None:
                fills.add(after[k][col])
            else:
                assert after[k][col] == r[col]
        assert len(fills) <= 1
        if fills:
            assert _rank_ok(vals, fills.pop(), 0.5)
