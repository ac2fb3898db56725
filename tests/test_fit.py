"""How many passes over the rows a fit takes when features say nearly the same."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors

from jobsignal.config import CATEGORIES
from jobsignal.operators import model as M
from jobsignal.operators.features import FeatureState


def _rows(spark):
    """Made-up training rows: two independent values, every other feature a near copy of one of them."""
    rng = np.random.default_rng(5)
    state = FeatureState()
    names = state.feature_names
    base = rng.normal(size=(600, 2))
    x = base[:, np.arange(len(names)) % 2] + 0.03 * rng.normal(size=(600, len(names)))
    y = np.digitize(base[:, 0] + base[:, 1] ** 2 + rng.normal(size=600), [0, 1, 2])
    rows = [(*map(float, r), CATEGORIES[k]) for r, k in zip(x, y)]
    return spark.createDataFrame(rows, [*names, "noisy_category"]).coalesce(2), state


def _jobs(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_near_copies_of_features_take_few_passes(spark, monkeypatch):
    rows, state = _rows(spark)
    turned = _jobs(spark, "turned", lambda: M.train_classifier(rows, state))
    monkeypatch.setattr(M, "principal_axes", lambda x, col, size: np.eye(size))
    plain = _jobs(spark, "plain", lambda: M.train_classifier(rows, state))
    assert turned < 0.6 * plain


def test_axes_are_a_rotation_without_narrow_ones(spark):
    """The third value is the sum of the others and the fourth constant, so two axes would hold nothing."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 2))
    x = np.column_stack([x, x.sum(axis=1), np.zeros(200)])
    df = spark.createDataFrame([(Vectors.dense(r),) for r in x], ["v"])
    axes = M.principal_axes(df, "v", 4)
    assert np.allclose(axes.T @ axes, np.eye(4))
    assert (x @ axes).var(axis=0).min() > 0.1


def test_moments_come_from_one_vector_per_row(spark):
    """Nulls count as 0, or -1 in days; a constant column keeps scale 1, and so does a table without rows."""
    cols = ["days_since_created", "amount", "same"]
    df = spark.createDataFrame([(None, 4.0, 0.1), (3.0, None, 0.1), (4.0, 5.0, 0.1)], "days_since_created double, amount double, same double")
    means, scales = M.vector_moments(M.assembled(df, cols), cols)
    assert np.allclose([means[c] for c in cols], [2, 3, 0.1])
    assert np.allclose([scales[c] for c in cols], [np.std([-1, 3, 4]), np.std([4, 0, 5]), 1])
    z = np.array([r["_features"].toArray() for r in M.scaled(M.assembled(df, cols), cols, means, scales).collect()])
    assert np.allclose(z.mean(axis=0), 0) and np.allclose(z.std(axis=0), [1, 1, 0])
    assert M.fit_scaler(df.limit(0), cols) == (dict.fromkeys(cols, 0.0), dict.fromkeys(cols, 1.0))
