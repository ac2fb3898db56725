"""Money at risk with subtotals at every level of one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.session import materialize

AMOUNTS = ("unpaid_invoice_amount", "sent_quote_amount", "money_at_risk")
LEVELS = {"trade": ["trade"], "cohort": ["cohort_name"], "trade_cohort": ["trade", "cohort_name"], "account": ["trade", "cohort_name", "account_id"]}


def money_rollup(money: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Jobs and amounts of ``money`` (account_id and the three amounts per job) in total and by
    trade, cohort, both, and account, with each group's share of the total.

    Jobs are summed up per account before the levels are formed, so the levels copy
    accounts, not jobs. The total has a row even without jobs.
    """
    keys = ["account_id", "trade", "cohort_name"]
    accounts = money.groupBy("account_id").agg(F.count("*").alias("job_count"), *[F.sum(a).alias(a) for a in AMOUNTS])
    accounts = materialize(accounts.join(cohort_members.select(*keys), "account_id"), "money_by_account")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("job_count", "long"), *[(a, "decimal(18,2)") for a in AMOUNTS])]
    total = accounts.agg(*sums)
    # grouping_id has a bit for each of trade, cohort_name and account_id that a level leaves out
    bits = {sum(1 << k for k, c in enumerate(("account_id", "cohort_name", "trade")) if c not in by): level for level, by in LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_left_out") == b, F.lit(name)) for b, name in bits.items()])
    groups = accounts.groupingSets([[F.col(c) for c in by] for by in LEVELS.values()], "trade", "cohort_name", "account_id").agg(F.grouping_id().alias("_left_out"), *sums)
    none = F.lit(None).cast("string")
    rows = groups.select(level.alias("level"), "trade", "cohort_name", "account_id", "job_count", *AMOUNTS).unionByName(
        total.select(F.lit("total").alias("level"), none.alias("trade"), none.alias("cohort_name"), none.alias("account_id"), "job_count", *AMOUNTS))
    whole = total.select("money_at_risk").scalar().cast("double")
    return rows.withColumn("share_of_total", F.try_divide(F.col("money_at_risk").cast("double"), whole))
