"""Jobs that repeat a request entered in the same account shortly before.

Texts are compared once per account, however many jobs share them; two texts can only be
similar if they share one of their rarer words. The first job that another repeats is then
the next one in time after the start of the other's window, so jobs are never paired up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions import job_text
from jobsignal.functions.dates import MICROS_PER_DAY
from jobsignal.session import materialize
from jobsignal.sources.current import job_key


def text_words() -> Column:
    """A job's distinct words, the longest first: long words are rare ones."""
    found = F.array_distinct(F.regexp_extract_all(job_text(), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    return F.transform(F.array_sort(F.transform(found, lambda w: F.struct((-F.length(w)).alias("size"), w.alias("word")))), lambda s: s["word"])


def similar_texts(texts: DataFrame, tenths: int) -> DataFrame:
    """Pairs of different texts of one account that share ``tenths`` tenths of their words and are
    at most one span apart: account_id, text, other (the later one), similarity.

    ``texts``: account_id, span, text, words. So similar a text must have a word in common
    within the first words of both: those beyond the share that may differ. Texts meet there by
    their number of words and a bitmap of them only; what the bitmaps leave gets its words back.
    """
    n, differ = F.size("words"), 10 - tenths
    first = F.slice("words", 1, n - F.expr(f"(size(words) * {tenths} + 9) div 10").cast("int") + 1)
    bits = F.expr("aggregate(words, 0L, (bits, word) -> bits | shiftleft(1L, cast(pmod(xxhash64(word), 64) as int)))")
    rows = texts.select("account_id", "span", "text", n.alias("n"), bits.alias("bits"), F.explode(first).alias("word"))
    earlier = rows.withColumn("span", F.explode(F.array("span", F.col("span") + 1))).alias("a")
    # a bit that only one text has stands for at least one word that only it has
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    both = earlier.join(rows.alias("b"), ["account_id", "span", "word"]).where(
        (F.col("a.text") != F.col("b.text")) & (F.col("a.n") * 10 >= F.col("b.n") * tenths) & (F.col("b.n") * 10 >= F.col("a.n") * tenths)
        & (apart * (10 + tenths) <= (F.col("a.n") + F.col("b.n")) * differ))
    pairs = both.select("account_id", F.col("a.text").alias("text"), F.col("b.text").alias("other")).distinct()
    words = texts.groupBy("account_id", "text").agg(F.any_value("words").alias("words"))
    pairs = pairs.join(words.withColumnRenamed("words", "own"), ["account_id", "text"]).join(words.withColumnRenamed("text", "other"), ["account_id", "other"])
    shared = F.size(F.array_intersect("own", "words"))
    pairs = pairs.withColumn("shared", shared).withColumn("all", F.size("own") + F.size("words") - F.col("shared"))
    return pairs.where(F.col("shared") * 10 >= F.col("all") * tenths).select("account_id", "text", "other", (F.col("shared") / F.col("all")).alias("similarity"))


def resubmitted_leads(jobs: DataFrame, days: int = 14, tenths: int = 7) -> DataFrame:
    """Per job that repeats others of the ``days`` days before: the first of them, the hours
    between the two and their similarity (shared words / all words).

    Jobs of different customers don't repeat each other; an unknown customer may be any. Jobs
    without a creation time or without words are left out. At equal times the lower job_id came first.
    """
    width = days * MICROS_PER_DAY
    words = text_words()
    leads = jobs.where("job_created_timestamp is not null").select(
        "account_id", "job_id", "customer_id", F.unix_micros("job_created_timestamp").alias("at"), words.alias("words")).where(F.size("words") > 0)
    leads = materialize(leads.withColumn("text", F.unhex(F.sha2(F.concat_ws(" ", "words"), 256))).withColumn("span", F.floor(F.col("at") / F.lit(width))), "leads")
    texts = leads.groupBy("account_id", "span", "text").agg(F.any_value("words").alias("words"))
    pairs = materialize(similar_texts(texts, tenths), "similar_texts")

    # Every job can be found under its own customer and under any; one with a customer looks
    # among those of this customer and those without, one without looks among all.
    known = F.col("customer_id").cast("string")
    found_under = F.array(F.lit("any"), F.coalesce(known, F.lit("none")))
    looks_under = F.when(known.isNull(), F.array(F.lit("any"))).otherwise(F.array(F.lit("none"), known))
    nobody = F.lit(None).cast("struct<at:bigint,job_id:bigint>")
    points = leads.select("account_id", "text", "span", F.explode(found_under).alias("who"), F.col("at").alias("from"), 
                          F.struct("at", "job_id").alias("lead"), nobody.alias("later"), F.lit(None).cast("double").alias("similarity"))
    # the window of a job begins in the span before its own and ends in its own
    starts = F.array(*[F.named_struct(F.lit("span"), span, F.lit("from"), start) for span, start in ((F.col("span") - 1, F.col("at") - width), (F.col("span"), F.col("span") * width))])
    later = leads.drop("words")
    asked = later.withColumnRenamed("text", "other").join(pairs, ["account_id", "other"]).drop("other").unionByName(
        later.withColumn("similarity", F.lit(1.0))).withColumn("who", F.explode(looks_under))
    asked = asked.select("account_id", "text", "who", F.struct("at", "job_id").alias("later"), "similarity", nobody.alias("lead"), F.inline(starts))
    back = Window.partitionBy("account_id", "text", "who", "span").orderBy(F.desc("from"), F.col("lead").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    met = reduce(DataFrame.unionByName, [points, asked]).withColumn("first", F.last("lead", ignorenulls=True).over(back))
    best = met.where("later is not null and first < later").groupBy("account_id", "later").agg(F.min(F.struct("first", "similarity")).alias("best"))
    hours = (F.col("later.at") - F.col("best.first.at")) / 3_600_000_000
    return best.select("account_id", F.col("later.job_id").alias("job_id"), F.col("best.first.job_id").alias("first_id"), hours.alias("hours_apart"), "best.similarity").select(
        job_key().alias("job_key"), "account_id", job_key(job="first_id").alias("first_job_key"), "hours_apart", "similarity")
