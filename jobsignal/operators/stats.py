"""Distributed order statistics: running totals, exact quantiles, gaps, correlation.

A window partitioned by a handful of classes (four categories, two entity types)
would run on a handful of tasks however large the data. Ranks are taken in ranges
of a global sort instead, which split any group and any run of equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.session import materialize


def running_totals(df: DataFrame, groups: Sequence[str], order_cols, sum_cols: Sequence[str],
                   descending: bool = False) -> DataFrame:
    """Add ``<c>_cum``: the sum of ``c`` over the rows of the group up to and
    including this one in the given order. Rows must be unique on
    (groups, order columns).

    The rows are sorted once by the whole order and written with the number of
    their range; sums are taken inside each range, and one row per range holds what
    came before it. Ranges are equally large however many rows share a value.
    """
    groups, order = list(groups), [order_cols] if isinstance(order_cols, str) else list(order_cols)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranges = materialize(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    here = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sum_cols])
    offsets = sums.select(*groups, "_range", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}_before")
                                               for c in sum_cols])
    out = ranges.withColumns({f"{c}_cum": F.sum(c).over(here) for c in sum_cols}).join(offsets, [*groups, "_range"])
    return out.withColumns({f"{c}_cum": F.col(f"{c}_cum") + F.col(f"_{c}_before") for c in sum_cols}) \
              .drop("_range", *[f"_{c}_before" for c in sum_cols])


def exact_quantiles(df: DataFrame, group_col: str, value_col: str, probs: Sequence[float],
                    groups: Sequence | None = None) -> DataFrame:
    """Linear-interpolation quantiles per group, exactly.

    The value at position p * (n - 1) of the ascending non-null values,
    interpolating between neighbours (the median of an even count is the mean
    of the two middle values). Values are first counted per distinct value, and
    ranks are running totals of the counts. ``groups`` lists groups that must
    appear even with no values (value null, n_values 0).

    Returns group_col, quantile, n_values, value (double).
    """
    spark, gtype = df.sparkSession, df.schema[group_col].dataType
    vals = (df.where(F.col(value_col).isNotNull())
              .select(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v"))
              .groupBy("_g", "_v").agg(F.count("*").alias("_n")))
    cum = running_totals(vals, ["_g"], "_v", ["_n"])
    totals = cum.groupBy("_g").agg(F.max("_n_cum").alias("n_values"))
    # A value covers the positions from the first to the last of its copies. Only the few
    # that hold a wanted position, or its neighbour, are kept and copied per level.
    every = F.array(*[F.lit(float(p)) for p in probs])
    levels = F.explode(every).alias("quantile")
    first, last = F.col("_n_cum") - F.col("_n"), F.col("_n_cum") - 1

    def holds(level: Column) -> Column:
        place = level * (F.col("n_values") - 1)
        return ((first <= F.floor(place)) & (last >= F.floor(place))) | ((first <= F.ceil(place)) & (last >= F.ceil(place)))

    held = cum.join(totals, "_g").where(F.exists(every, holds)).select("*", levels).where(holds(F.col("quantile")))
    at = F.col("quantile") * (F.col("n_values") - 1)
    low, high, share = F.min("_v"), F.max("_v"), F.first(at - F.floor(at))
    picked = held.groupBy("_g", "quantile").agg((low + share * (high - low)).alias("value"))
    wanted = totals if groups is None else spark.createDataFrame([(g,) for g in groups], ["_g"]).select(
        F.col("_g").cast(gtype).alias("_g")).join(totals, "_g", "left").fillna({"n_values": 0})
    return wanted.select("*", levels).join(picked, ["_g", "quantile"], "left").select(
        F.col("_g").alias(group_col), "quantile", F.col("n_values").cast("long").alias("n_values"), "value")


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, probs: Sequence[float],
                     groups: Sequence | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from Spark's mergeable quantile sketch.

    Each value is an actual value whose rank is within n / accuracy of the exact
    rank; the sketch is built map-side and merged, so no group is buffered
    whole. Returns group_col, quantile, n_values (exact), value (double).
    """
    spark = df.sparkSession
    agg = (df.where(F.col(value_col).isNotNull())
             .groupBy(F.col(group_col).alias("_g"))
             .agg(F.count("*").alias("n_values"),
                  F.percentile_approx(F.col(value_col).cast("double"),
                                      F.array(*[F.lit(float(p)) for p in probs]),
                                      accuracy).alias("_q")))
    if groups is not None:
        gdf = spark.createDataFrame([(g,) for g in groups], ["_g"]).select(
            F.col("_g").cast(df.schema[group_col].dataType).alias("_g"))
        agg = gdf.join(agg, "_g", "left").fillna({"n_values": 0})
    pos = F.posexplode(F.array(*[F.lit(float(p)) for p in probs]))
    return agg.select("_g", "n_values", "_q", pos.alias("_i", "quantile")).select(
        F.col("_g").alias(group_col), "quantile", F.col("n_values").cast("long"),
        F.when(F.col("n_values") > 0, F.element_at("_q", F.col("_i") + 1)).alias("value"))


def consecutive_gaps(df: DataFrame, groups: Sequence[str], ts_col: str) -> DataFrame:
    """Per group: n_events, mean and max gap in days between consecutive times.

    Null times are dropped; equal times give zero gaps; the mean gap is
    (last - first) / (n - 1). A group is one entity's history.
    """
    groups = list(groups)
    ev = df.where(F.col(ts_col).isNotNull()).select(*groups, F.unix_micros(F.col(ts_col)).alias("_t"))
    gap = F.col("_t") - F.lag("_t").over(Window.partitionBy(*groups).orderBy("_t"))
    per = ev.withColumn("_gap", gap).groupBy(*groups).agg(
        F.count("*").cast("int").alias("n_events"), F.avg("_gap").alias("_mean"), F.max("_gap").alias("_max"))
    day = 86_400_000_000.0
    return per.select(*groups, "n_events", (F.col("_mean") / day).alias("mean_gap_days"),
                      (F.col("_max") / day).alias("max_gap_days"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null, not an error, for a constant column."""
    cx = F.col(x) if isinstance(x, str) else x
    cy = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(cx, cy), F.stddev_pop(cx) * F.stddev_pop(cy))
