"""Continuous current state and engagement from streamed logs.

* Job and child change logs: ``foreachBatch`` adds each micro-batch to a
  current-state table as a part of its own; readers take the highest revision, so
  a batch replayed after a stop changes nothing.
* UI actions: each micro-batch is deduplicated, then compared with the rows
  written before. Exact copies share ``ingested_at``, so only the written rows of
  the batch's load days are read. However late a copy or a new action arrives,
  the first is dropped and the second is kept.
* Account engagement: the figures of the accounts in a batch are computed anew
  from the deduplicated actions.

``run_to_end`` processes everything available and stops (``availableNow``),
which is also how a scheduled job keeps the tables current.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import utc_day_number
from jobsignal.operators.features import fe_account_features
from jobsignal.plans.incremental import job_state_table, merge_job_batch
from jobsignal.sources.schemas import ENTITY_ID, SCHEMAS
from jobsignal.sources.versioned import LatestTable, keep_latest

CHILD_LOGS = (
    ("quote", "quote_changes", "last_quote_event_ts"),
    ("invoice", "invoice_changes", "last_invoice_event_ts"),
    ("appointment", "appointment_changes", "last_appt_event_ts"),
    ("estimate", "estimate_changes", "last_estimate_event_ts"),
)


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of change of a single file; empty for a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where)
    return f"-{status.getLen()}-{status.getModificationTime()}" if status.isFile() else ""


def progress(spark: SparkSession, root: str, name: str, *sources: str) -> str:
    """The stream's checkpoint. Spark remembers files by name, so a single file that a fuller
    export has replaced gets a new one and is read again; rows that come twice change nothing."""
    return os.path.join(root, f"_checkpoint_{name}" + "".join(file_stamp(spark, s) for s in sources))


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a source folder (or a single file) with its declared schema.

    The file source watches folders; a single file is read through a glob on
    its own name, which the source accepts.
    """
    if file_stamp(spark, path):
        path = path + "*"
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---- Jobs -----------------------------------------------------------------------------

def stream_job_state(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    table = job_state_table(spark, os.path.join(root, "jobs"))
    run_to_end(read_stream(spark, source, "job_changes", max_files).writeStream
               .foreachBatch(lambda batch, _: merge_job_batch(table, batch)),
               progress(spark, root, "jobs", source))
    return table.read()


# ---- Children -------------------------------------------------------------------------

CHILD_SCHEMA = "account_id string, child_id bigint, job_id bigint, entity_revision int, last_event_ts timestamp"


def child_table(spark: SparkSession, root: str, entity: str) -> LatestTable:
    return LatestTable(spark, os.path.join(root, entity), _parse_datatype_string(CHILD_SCHEMA),
                       ("account_id", "child_id"))


def stream_child_state(spark: SparkSession, sources: dict[str, str], root: str,
                       max_files: int | None = None) -> DataFrame:
    """Union the four child streams; each type has its own table."""
    streams = None
    for entity, name, ts in CHILD_LOGS:
        s = read_stream(spark, sources[name], name, max_files).select(
            F.lit(entity).alias("entity"), "account_id", F.col(ENTITY_ID[name]).alias("child_id"),
            "job_id", "entity_revision", F.col(ts).alias("last_event_ts"))
        streams = s if streams is None else streams.unionByName(s)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for entity, _, _ in CHILD_LOGS:
            rows = batch.where(F.col("entity") == entity).drop("entity")
            child_table(spark, root, entity).add(keep_latest(rows, ("account_id", "child_id")))
        batch.unpersist()

    run_to_end(streams.writeStream.foreachBatch(upsert), progress(spark, root, "children", *sources.values()))
    out = None
    for entity, _, _ in CHILD_LOGS:
        t = child_table(spark, root, entity).read().select(F.lit(entity).alias("entity"), "*")
        out = t if out is None else out.unionByName(t)
    return out


# ---- UI actions -------------------------------------------------------------------------

UI_COLUMNS = ("account_id", "action_timestamp", "action_date", "event_name", "action_category", "ingested_at")


def written_actions(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*SCHEMAS["ui_actions"].fields, StructField("load_day", LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


def add_new_actions(batch: DataFrame, path: str) -> None:
    """Append the rows of ``batch`` that are not at ``path`` yet, one copy of each."""
    rows = batch.select(*UI_COLUMNS).distinct().withColumn("load_day", utc_day_number("ingested_at").cast("long"))
    days = [r[0] for r in rows.select("load_day").distinct().collect()]
    old = written_actions(batch.sparkSession, path).where(F.col("load_day").isin(*days)).alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*UI_COLUMNS, "load_day")]
    rows.alias("new").join(old, same, "left_anti").write.mode("append").partitionBy("load_day").parquet(path)


def stream_ui_dedup(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    out = os.path.join(root, "actions")
    run_to_end(read_stream(spark, source, "ui_actions", max_files).writeStream
               .foreachBatch(lambda batch, _: add_new_actions(batch, out)),
               progress(spark, root, "actions", source))
    return written_actions(spark, out).select(*UI_COLUMNS)


def engagement_table(spark: SparkSession, root: str) -> LatestTable:
    figures = fe_account_features(spark.createDataFrame([], SCHEMAS["ui_actions"]))
    schema = StructType([*figures.schema.fields, StructField("batch", LongType())])
    return LatestTable(spark, os.path.join(root, "engagement"), schema, ("account_id",), "batch")


def stream_engagement(spark: SparkSession, source: str, cohort_members: DataFrame, root: str,
                      max_files: int | None = None, cfg: TriageConfig = DEFAULT) -> DataFrame:
    table, actions = engagement_table(spark, root), os.path.join(root, "actions")
    stream = read_stream(spark, source, "ui_actions", max_files).join(cohort_members.select("account_id"), "account_id", "left_semi")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        add_new_actions(batch, actions)
        own = written_actions(batch.sparkSession, actions).join(batch.select("account_id").distinct(), "account_id", "left_semi")
        # the stream's own numbers start again with a new checkpoint
        last = table.rows().agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
        table.add(fe_account_features(own, cfg).withColumn("batch", F.lit(last + 1).cast("long")))

    run_to_end(stream.writeStream.foreachBatch(refresh), progress(spark, root, "engagement", source))
    return table.read().drop("batch", "first_action_date")


# ---- Named jobs ---------------------------------------------------------------------------

def _root(spark, job, sf_dir):
    from jobsignal.session import workspace
    return workspace(spark, job, os.path.abspath(sf_dir))


def _src(sf_dir, name):
    return os.path.join(sf_dir, f"{name}.parquet")


def stream_current_job_state(spark, sf_dir):
    return stream_job_state(spark, _src(sf_dir, "job_changes"), _root(spark, "stream_jobs", sf_dir))


def stream_current_child_state(spark, sf_dir):
    sources = {name: _src(sf_dir, name) for _, name, _ in CHILD_LOGS}
    return stream_child_state(spark, sources, _root(spark, "stream_children", sf_dir))


def stream_ui_action_dedup(spark, sf_dir):
    return stream_ui_dedup(spark, _src(sf_dir, "ui_actions"), _root(spark, "stream_actions", sf_dir))


def stream_account_engagement(spark, sf_dir):
    from jobsignal.sources.readers import read_source
    cm = read_source(spark, sf_dir, "cohort_members")
    return stream_engagement(spark, _src(sf_dir, "ui_actions"), cm, _root(spark, "stream_engagement", sf_dir))
