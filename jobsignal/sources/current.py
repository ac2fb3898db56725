"""Current state of each entity from its change log.

A change log holds one row per revision. The current state is the row with the
highest ``entity_revision`` per (account_id, id); the ``is_last_entity_revision``
flag is ignored because it is sometimes null, and ``loaded_at`` is ignored so a
late row still wins when its revision is highest. Rows equal in key and revision
are identical copies, so any one may be kept.

The selection is a ``row_number() = 1`` window: Spark plans it with a partial
group limit before the shuffle, so repeated revisions collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DROPPED = ("is_last_entity_revision", "loaded_at")


def job_key(account: str = "account_id", job: str = "job_id"):
    """account_id, '|', job_id in decimal digits; null when either is null."""
    return F.concat(F.col(account), F.lit("|"), F.col(job).cast("string"))


def current_revision(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the highest revision per (account_id, ``id_col``)."""
    w = Window.partitionBy("account_id", id_col).orderBy(F.col("entity_revision").desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn", *_DROPPED))


def current_jobs(job_changes: DataFrame) -> DataFrame:
    cur = current_revision(job_changes, "job_id")
    return cur.select(job_key().alias("job_key"), *cur.columns)


def _current_child(df: DataFrame, id_col: str) -> DataFrame:
    cur = current_revision(df, id_col)
    rest = [c for c in cur.columns if c not in ("account_id", id_col, "job_id")]
    return cur.select("account_id", id_col, "job_id", job_key().alias("job_key"), *rest)


def current_quotes(quote_changes: DataFrame) -> DataFrame:
    return _current_child(quote_changes, "quote_id")


def current_invoices(invoice_changes: DataFrame) -> DataFrame:
    return _current_child(invoice_changes, "invoice_id")


def current_appointments(appointment_changes: DataFrame) -> DataFrame:
    return _current_child(appointment_changes, "appointment_id")


def current_estimates(estimate_changes: DataFrame) -> DataFrame:
    return _current_child(estimate_changes, "estimate_id")
