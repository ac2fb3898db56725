"""Front-end actions grouped into sittings.

All actions of an account within the same half hour by the clock belong together, as a
sitting ends with a pause of half an hour. So actions are first summed up per half hour,
which shrinks even an account with a large share of all actions to one row per half hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MICROS = 30 * 60 * 1_000_000
QUOTE = "Quote Sent"


def sittings(actions: DataFrame) -> DataFrame:
    """One row per sitting of ``actions`` (distinct, with account_id, action_timestamp and
    action_category): started_at, ended_at, action_count, quotes_sent, and for sittings with a
    quote what came before the first one: actions_before_quote, seconds_to_quote and categories_before.

    Actions without a time are left out; those at the instant of the first quote are not before it.
    """
    at = F.unix_micros("action_timestamp")
    dated = actions.where("action_timestamp is not null").select("account_id", "action_category", at.alias("at"), F.floor(at / F.lit(PAUSE_MICROS)).alias("slot"))
    is_quote = F.col("action_category") == QUOTE
    first_quote = F.min(F.when(is_quote, F.col("at"))).over(Window.partitionBy("account_id", "slot"))
    early = F.coalesce(F.col("at") < F.col("quote_at"), F.lit(True))
    slots = dated.withColumn("quote_at", first_quote).groupBy("account_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.count_if(is_quote).alias("quotes"), F.max("quote_at").alias("quote_at"),
        F.count_if(early).alias("n_early"), F.collect_set(F.when(early, F.col("action_category"))).alias("early"))
    order = Window.partitionBy("account_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= PAUSE_MICROS, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order))
    # slots after the one with the first quote don't count as before it
    own = Window.partitionBy("account_id", "number")
    leads = F.col("slot") <= F.min(F.when(F.col("quotes") > 0, F.col("slot"))).over(own)
    found = numbered.withColumn("leads", leads).groupBy("account_id", "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("action_count"), F.sum("quotes").alias("quotes_sent"), F.min("quote_at").alias("quote_at"),
        F.sum(F.when(F.col("leads"), F.col("n_early"))).alias("actions_before_quote"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("leads"), F.col("early"))))).alias("categories_before"))
    return found.select(
        "account_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "action_count", "quotes_sent",
        "actions_before_quote", ((F.col("quote_at") - F.col("first")) / 1_000_000).alias("seconds_to_quote"), "categories_before")


def before_quotes(found: DataFrame) -> DataFrame:
    """Per action category, the share of quote-sending sittings that have it before their first quote."""
    quoting = found.where("quotes_sent > 0")
    counts = quoting.select(F.explode("categories_before").alias("action_category")).groupBy("action_category").agg(F.count("*").alias("sessions"))
    return counts.select("action_category", "sessions", (F.col("sessions") / quoting.agg(F.count("*")).scalar()).alias("share"))
