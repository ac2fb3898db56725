"""Appointments of an account that overlap.

All starts and ends of an account are put in order of time. How many have started and ended
by then says how many appointments run at any event, and how many an appointment clashes
with, without looking at pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions import norm_status
from jobsignal.operators.stats import running_totals
from jobsignal.session import materialize

CANCELLED = ("cancelled", "canceled")
#: Events whose running counts are kept in one row.
BLOCK = 1024


def appointment_clashes(appointments: DataFrame) -> DataFrame:
    """Appointments that overlap others of their account: clash_count, and most_at_once, the
    largest number (itself included) that run at one instant while it runs.

    Cancelled appointments and those without a time span are left out. One that starts when
    another ends doesn't clash with it. The events are ranked by one global sort, so an
    account with a large share of all appointments is spread over the tasks; the counts
    between an appointment's start and end are looked up in blocks of events.
    """
    held = appointments.where(~norm_status("last_appt_event_type").isin(*CANCELLED) & (F.col("start_date") < F.col("end_date")))
    # at one instant ends come first (0), so that what follows on doesn't clash
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(k).alias("is_start")) for k, c in ((0, "end_date"), (1, "start_date"))])
    events = held.select("account_id", "appointment_id", F.inline(ends)).withColumns({"one": F.lit(1), "change": 2 * F.col("is_start") - 1})
    order = running_totals(events, ["account_id"], ["at", "is_start", "appointment_id"], ["one", "is_start", "change"])
    order = materialize(order.select(
        "account_id", "appointment_id", F.col("is_start"), (F.col("one_cum") - 1).alias("place"),
        F.col("is_start_cum").alias("started"), F.col("change_cum").alias("running")), "appointment_events")

    def when(is_start: int, value: Column) -> Column:
        return F.max(F.when(F.col("is_start") == is_start, value))

    spans = order.groupBy("account_id", "appointment_id").agg(
        when(1, F.col("place")).alias("first"), when(0, F.col("place")).alias("last"),
        (when(0, F.col("started")) - when(1, F.col("place") + 1 - F.col("started")) - 1).alias("clash_count")).where("clash_count > 0")
    blocks = order.groupBy("account_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "running"))), lambda e: e["running"]).alias("running"))
    low = F.greatest(F.col("first") - F.col("block") * BLOCK, F.lit(0))
    high = F.least(F.col("last") - F.col("block") * BLOCK, F.lit(BLOCK))
    most = spans.withColumn("block", F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.expr(f"(last - 1) div {BLOCK}")))) \
                .join(blocks, ["account_id", "block"]) \
                .groupBy("account_id", "appointment_id", "clash_count") \
                .agg(F.max(F.array_max(F.slice("running", (low + 1).cast("int"), (high - low).cast("int")))).alias("most_at_once"))
    return held.join(most, ["account_id", "appointment_id"]).select(
        "account_id", "appointment_id", "job_key", "start_date", "end_date", F.col("clash_count").cast("long"), F.col("most_at_once").cast("long"))
