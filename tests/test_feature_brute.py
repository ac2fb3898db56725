"""Feature matrix, correlations, per-label means and scaling against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from jobsignal import queries as Q


@pytest.fixture(scope="module")
def mat(spark, odd):
    t = Q.Triage.from_dir(spark, odd)
    return t, t.matrix.toPandas().set_index("job_key").sort_index()


def test_matrix_columns_equal_the_feature_jobs(spark, odd, mat):
    t, m = mat
    names = t.state.feature_names
    assert len(names) == len(set(names)) and m.index.is_unique
    for job in (Q.frequency_features, Q.financial_features, Q.lifecycle_features, Q.behavioural_features,
                Q.backend_engagement_features, Q.log_amount_features, Q.imputed_recency_features):
        part = job(spark, odd).toPandas().set_index("job_key").sort_index()
        for c in part.columns:
            if c in m.columns:
                np.testing.assert_allclose(m[c].astype(float), part[c].astype(float), rtol=1e-12, err_msg=c)
    fe = Q.frontend_engagement_features(spark, odd).toPandas().set_index("job_key").sort_index()
    for c in ("fe_total_action_count", "fe_action_velocity", "fe_days_since_last_action"):
        np.testing.assert_allclose(m[c], fe[c], rtol=1e-12)
    ind = Q.lead_source_indicators(spark, odd).toPandas()
    wide = ind.pivot(index="job_key", columns="column_name", values="indicator").sort_index()
    for c in wide.columns:
        np.testing.assert_array_equal(m[c].to_numpy(), wide[c].to_numpy())


def test_target_correlation(mat):
    t, m = mat
    from jobsignal.queries import target_correlation_table
    got = target_correlation_table(t.matrix, t.state.feature_names).toPandas()
    names = t.state.feature_names
    r = m[names].astype(float).corrwith(m["target"].astype(float))
    strength = r.abs().dropna().sort_values(ascending=False)
    got = got.sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) == min(20, len(names))
    np.testing.assert_allclose(got.abs_correlation.dropna().to_numpy(), strength.to_numpy()[:len(got.dropna())],
                               atol=1e-9)
    cut = strength.iloc[min(19, len(strength) - 1)]
    for _, row in got.iterrows():
        assert row.correlation == pytest.approx(r[row.feature], abs=1e-9)
        assert abs(r[row.feature]) >= cut - 1e-9


def test_correlation_matrix(mat):
    t, m = mat
    from jobsignal.queries import correlation_matrix_table
    got = correlation_matrix_table(t.matrix, t.state.feature_names).toPandas()
    cols = sorted(set(got.feature_a))
    c = m[cols].astype(float).corr()
    for _, row in got.iterrows():
        exp = c.loc[row.feature_a, row.feature_b]
        if np.isnan(exp):
            assert row.correlation is None or np.isnan(row.correlation)
        else:
            assert row.correlation == pytest.approx(exp, abs=1e-9)


def test_features_by_label(mat):
    t, m = mat
    from jobsignal.queries import features_by_label_table
    got = features_by_label_table(t.matrix, t.state.feature_names).toPandas()
    exp = m.groupby("v1_category")[t.state.feature_names].mean()
    for _, row in got.iterrows():
        assert row["mean"] == pytest.approx(exp.loc[row.category, row.feature], rel=1e-9, abs=1e-9)


def test_standardize_uses_train_population_moments(spark, odd, mat):
    t, m = mat
    got = Q.standardize_features(spark, odd).toPandas().set_index("job_key").sort_index()
    split = t.split.toPandas().set_index("job_key").sort_index()
    names = t.state.feature_names
    x = m[names].astype(float).copy()
    for c in names:
        x[c] = x[c].fillna(-1.0 if "days_since" in c else 0.0)
    train = x[~split["in_test"]]
    mu, sd = train.mean(), train.std(ddof=0).replace(0.0, 1.0)
    np.testing.assert_allclose(got[names].to_numpy(), ((x - mu) / sd).to_numpy(), rtol=1e-9, atol=1e-9)
