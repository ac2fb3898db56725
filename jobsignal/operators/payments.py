"""How long sent invoices stay unpaid, those still open included.

Leaving open invoices out would make payment look faster than it is: they count among
those at risk for as long as they have been open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import as_of_lit, norm_status
from jobsignal.functions.dates import MICROS_PER_DAY


def invoice_waits(invoice_changes: DataFrame, invoices: DataFrame, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """Per current invoice that was sent up to the as-of instant: account_id, invoice_id, days
    (whole, from its first issue to its payment, or to the as-of instant while it is open) and is_paid.

    A payment after the as-of instant is not known yet. An invoice with status paid but no
    payment time is left out, as its days are unknown.
    """
    now = as_of_lit(cfg.as_of)
    sent = invoice_changes.groupBy("account_id", "invoice_id").agg(F.min("issued_timestamp").alias("sent_at")).where(F.col("sent_at") <= now)
    paid = F.coalesce(F.col("paid_timestamp") <= now, F.lit(False))
    until = F.when(paid, F.col("paid_timestamp")).otherwise(now)
    days = F.floor((F.unix_micros(until) - F.unix_micros("sent_at")) / F.lit(MICROS_PER_DAY))
    return invoices.join(sent, ["account_id", "invoice_id"]).where(paid | (norm_status("invoice_status") != "paid")).select(
        "account_id", "invoice_id", F.greatest(days, F.lit(0)).cast("int").alias("days"), paid.alias("is_paid"))


def time_to_payment(waits: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Per trade and number of days after which an invoice was paid: at_risk, paid and
    unpaid_share, the estimated share of invoices still unpaid after these days.

    Windows run over one row per trade and day, however many invoices there are.
    """
    by_day = waits.join(cohort_members.select("account_id", "trade"), "account_id").groupBy("trade", "days").agg(
        F.count("*").alias("n"), F.count_if("is_paid").alias("paid"))
    later = Window.partitionBy("trade").orderBy(F.desc("days"))
    steps = by_day.withColumn("at_risk", F.sum("n").over(later)).where("paid > 0")
    so_far = Window.partitionBy("trade").orderBy("days")
    # once all at risk have paid nothing is left; a logarithm can't say that
    left = F.when(F.col("paid") < F.col("at_risk"), F.log1p(-F.col("paid") / F.col("at_risk")))
    share = F.when(F.col("paid") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(left).over(so_far)))
    return steps.select("trade", "days", "at_risk", "paid", share.alias("unpaid_share"))


def median_days(curve: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Per trade, the first days at which half of the invoices are paid; null if never."""
    half = curve.groupBy("trade").agg(F.min(F.when(F.col("unpaid_share") <= 0.5, F.col("days"))).alias("median_days"))
    return cohort_members.select("trade").distinct().join(half, "trade", "left")
