"""Summarize job: keep the four five-minute summary tables up to date from the topic.

Each micro-batch of topic records

1. stores its decoded posts (see :mod:`.landing`) and sets undecodable records aside,
2. ranks every five-minute batch that it brought posts for anew, from all posts stored for that batch,
3. replaces those batches in the four tables, which are partitioned by ``batch_date``.

So a batch may be stored before all its posts have come, and a late post corrects it.  A day holds few summary
rows however large the feed is, so rewriting its partition is cheap.  The new content of the touched partitions is
written down before any table changes: a restart after a crash finds it and finishes the same replacement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import path_exists, prepare_session, run_dir, run_suffix, write_batch_once
from ..functions.timegrid import batch_end, utc_date
from ..operators.summaries import all_summaries
from ..sources import catalog as C
from ..sources.messages import RECORD_KEY, quarantine_records
from ..sources.streams import read_table_stream
from ..sources.tables import KINDS, POST_TOPIC, TERM_COLUMN, tag_history
from .landing import POST_SCHEMA, hour_of, land, land_posts, landed, landed_posts

SUMMARY_TRIGGER = "300 seconds"


def read_summary_tables(spark: SparkSession, tables: dict[str, str], with_batch_id: bool = False) -> DataFrame:
    """The four summary tables as one relation ``kind, term, total, batch_ts, batch_date[, batch_id]``."""
    return reduce(DataFrame.unionByName, [tag_history(C.read_summary(spark, tables[k]), k, with_batch_id) for k in KINDS])


def set_aside(messages: DataFrame, batch_id: int, folder: str) -> None:
    """Store the micro-batch's undecodable records with their reason, leaving out redelivered ones."""
    spark = messages.sparkSession
    bad = quarantine_records(messages.where(F.col("topic") == POST_TOPIC)).persist()
    try:
        hours = [r[0] for r in bad.select(hour_of("arrived_at")).distinct().collect()]
        known = landed(spark, folder, "kafka_partition INT, msg_offset BIGINT", hours).where(F.col("batch_id") < batch_id)
        land(bad.join(known.select(*RECORD_KEY), list(RECORD_KEY), "left_anti"), "arrived_at", batch_id, folder)
    finally:
        bad.unpersist()


def corrected_days(spark: SparkSession, posts_folder: str, hours: list[str], batch_id: int, tables: dict[str, str]) -> DataFrame:
    """What the tables must hold, after this micro-batch with posts of some ``hours``, for each day that it changes."""
    new = landed(spark, posts_folder, POST_SCHEMA, hours).where(F.col("batch_id") == batch_id)
    changed = new.select(batch_end("ts").alias("batch_ts")).distinct()
    days = [r[0] for r in changed.select(utc_date("batch_ts")).distinct().collect()]
    posts = landed_posts(spark, posts_folder, hours, batch_id)
    posts = posts.withColumn("batch_ts", batch_end("ts")).join(changed, "batch_ts", "left_semi")
    ranked = all_summaries(posts).withColumn("batch_id", F.lit(batch_id).cast("long"))
    stored = read_summary_tables(spark, tables, with_batch_id=True).where(F.col("batch_date").isin(days))
    return stored.join(changed, "batch_ts", "left_anti").unionByName(ranked)


def summarize_batch(spark: SparkSession, messages: DataFrame, batch_id: int, tables: dict[str, str], checkpoint: str, quarantine_path: str | None = None) -> None:
    """Take one micro-batch of topic records into the summary tables; a replay gives the same tables."""
    messages.persist()
    try:
        hours = land_posts(messages, batch_id, f"{checkpoint}/posts")
        if quarantine_path:
            set_aside(messages, batch_id, quarantine_path)
    finally:
        messages.unpersist()
    if not hours:
        return
    planned = f"{checkpoint}/corrections/batch_id={batch_id}"
    if not path_exists(spark, planned):
        write_batch_once(corrected_days(spark, f"{checkpoint}/posts", hours, batch_id, tables), planned)
    days = spark.read.parquet(planned)
    for kind in KINDS:
        C.overwrite_partitions(days.where(F.col("kind") == kind).withColumnRenamed("term", TERM_COLUMN[kind]), tables[kind])


def start_summaries(
    messages: DataFrame,
    tables: dict[str, str],
    checkpoint: str,
    quarantine_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the summarizer; undecodable records go to ``quarantine_path`` if given.

    ``checkpoint`` also holds the decoded posts, so a restart with it resumes where the last run stopped.
    """
    spark = messages.sparkSession
    return (
        messages.writeStream.option("checkpointLocation", f"{checkpoint}/summaries")
        .trigger(**(trigger or {"processingTime": SUMMARY_TRIGGER}))
        .foreachBatch(lambda batch, batch_id: summarize_batch(spark, batch, batch_id, tables, checkpoint, quarantine_path))
        .start()
    )


def stream_summaries(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the summarizer over everything landed so far and return the four tables.

    Output: ``kind, term, total, batch_ts, batch_date``.  Rerunning with the
    same database and checkpoint resumes where the last run stopped.
    """
    prepare_session(spark)
    ckpt = checkpoint or f"{run_dir(spark, 'stream_summaries')}/checkpoint"
    db = database or f"trendlens_stream_{run_suffix()}"
    C.ensure_database(spark, db, f"{ckpt}-tables")
    tables = C.ensure_summary_tables(spark, db)
    messages = read_table_stream(spark, tables_dir, "topic_messages", max_files_per_trigger)
    start_summaries(messages, tables, ckpt, f"{ckpt}/quarantined", {"availableNow": True}).awaitTermination()
    return read_summary_tables(spark, tables)
