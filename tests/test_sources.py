"""Reading, writing and validating the sources."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsignal.queries import table_profile
from jobsignal.sources.readers import SchemaMismatchError, check_schema, read_source, read_validated
from jobsignal.sources.writers import write_table


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_round_trip_keeps_nulls(spark, odd):
    src = read_source(spark, odd, "quote_changes")
    folder = tempfile.mkdtemp(prefix="csv-")
    n = write_table(src, os.path.join(folder, "quote_changes.csv"), fmt="csv")
    assert n == src.count()
    back = read_source(spark, folder, "quote_changes", fmt="csv")
    assert back.schema == src.schema
    assert _set(back) == _set(src)
    assert back.where(F.col("job_id").isNull()).count() == src.where(F.col("job_id").isNull()).count()


def test_wrong_type_fails(spark):
    df = spark.createDataFrame([("a", "not a number")], "account_id string, job_id string")
    with pytest.raises(SchemaMismatchError):
        check_schema(df, "job_changes")


def test_missing_column_fails(spark, sf001):
    df = read_source(spark, sf001, "ui_actions").drop("ingested_at")
    with pytest.raises(SchemaMismatchError, match="missing column ingested_at"):
        check_schema(df, "ui_actions")


def test_quarantine_holds_exactly_the_invalid_rows(spark, odd):
    valid, bad = read_validated(spark, odd, "quote_changes")
    raw = read_source(spark, odd, "quote_changes")
    invalid = raw.where(F.col("job_id").isNull() | F.col("account_id").isNull() | F.col("quote_id").isNull()
                        | F.col("entity_revision").isNull())
    assert valid.count() + bad.count() == raw.count()
    assert bad.count() == invalid.count()
    assert {r["source"] for r in bad.collect()} <= {"quote_changes"}


def test_table_profile_matches_pandas(spark, odd):
    prof = {(r["table_name"], r["column_name"]): r for r in table_profile(spark, odd).collect()}
    pdf = pd.read_parquet(os.path.join(odd, "estimate_changes.parquet"))
    for c in pdf.columns:
        r = prof[("estimate_changes", c)]
        assert r["row_count"] == len(pdf)
        assert r["null_count"] == int(pdf[c].isna().sum())
    assert prof[("estimate_changes", "cost")]["data_type"] == "decimal(18,2)"
    assert prof[("ui_actions", "action_date")]["data_type"] == "date"
