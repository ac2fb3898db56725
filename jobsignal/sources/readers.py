"""Schema-checked reads of the raw sources, with a split into valid and
quarantined rows."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.sources.schemas import PLACEMENT_COLUMNS, SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored source lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``name`` or fail."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def source_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_source(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with its declared schema.

    Parquet carries its own schema, which is checked against the declared one.
    CSV is parsed with the declared schema in fail-fast mode (empty fields are
    null), so a value of the wrong type fails the job instead of turning null.
    """
    path = source_path(base_dir, name, fmt)
    if fmt == "parquet":
        return check_schema(spark.read.parquet(path), name)
    if fmt == "csv":
        from jobsignal.sources.writers import CSV_TIMESTAMP_FORMAT
        return (spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "FAILFAST")
                .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    raise ValueError(f"unsupported format {fmt}")


def invalid_condition(name: str):
    cols = PLACEMENT_COLUMNS.get(name, ())
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def read_validated(spark: SparkSession, base_dir: str, name: str,
                   fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Return (valid rows, quarantined rows) of one source.

    A row is invalid when a column needed to place it is null. Quarantined rows
    keep their source name and the whole row as JSON, so rows of every source
    fit one quarantine table.
    """
    df = read_source(spark, base_dir, name, fmt)
    bad = invalid_condition(name)
    valid = df.where(~bad)
    quarantined = df.where(bad).select(
        F.lit(name).alias("source"), F.to_json(F.struct(*df.columns)).alias("row_json"))
    return valid, quarantined


@dataclass(frozen=True)
class Sources:
    """The seven raw sources as stored (every row, repeats included)."""

    job_changes: DataFrame
    quote_changes: DataFrame
    invoice_changes: DataFrame
    appointment_changes: DataFrame
    estimate_changes: DataFrame
    ui_actions: DataFrame
    cohort_members: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_sources(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Sources:
    return Sources(**{name: read_source(spark, base_dir, name, fmt) for name in SCHEMAS})
