"""Collect job: forward extended posts from the landed sample feed, capped per cycle.

The feed is read as a stream in landing order.  A line qualifies when it is a
JSON object whose top-level ``extended_tweet`` is present and not null.  In
each aligned ten-minute cycle of ``received_at`` at most ``cap`` qualifying
lines are forwarded, the earliest by ``(received_at, feed_seq)``; a line
received twice is forwarded twice.  Each forwarded line is published
unchanged (it already is one compact JSON value) as an unkeyed message.

Each micro-batch:

1. classifies its lines and ranks the qualifying ones per cycle,
2. reads how many lines of those cycles earlier micro-batches forwarded
   (from the sink itself, so sink and counter can never disagree),
3. keeps the lines that still fit under the cap and writes them to the sink
   folder ``batch_id=<id>``, which appears only when complete; a replayed batch finds it and writes nothing.

The per-cycle ranking is a salted two-level top-k (see
``operators.reports.top_k_per_group``): a burst cycle's lines are first cut
to ``cap`` per salt bucket, so the final ranking of a cycle sees at most
``64 * cap`` rows however many map tasks the cycle spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import path_exists, prepare_session, run_dir, write_batch_once
from ..functions.timegrid import interval_start
from ..operators.reports import top_k_per_group
from ..sources.messages import parse_object
from ..sources.streams import read_table_stream
from ..sources.tables import POST_TOPIC, read_feed

CYCLE_MINUTES = 10
CYCLE_CAP = 20_000
RELAY_TRIGGER = "600 seconds"
SINK_COLUMNS = ("feed_seq", "received_at", "cycle_start", "post_id", "value")
SINK_SCHEMA = "feed_seq BIGINT, received_at TIMESTAMP, cycle_start TIMESTAMP, post_id BIGINT, value STRING, batch_id BIGINT"


def parse_line(line: Column) -> Column:
    """A feed line parsed just enough to classify it, null if it is not a JSON object; an ``extended_tweet`` may be any value."""
    return parse_object(line, "extended_tweet STRING")


def is_object(line: Column) -> Column:
    """Whether a line is one JSON object."""
    return parse_line(line).isNotNull()


def line_class(line: Column) -> Column:
    """keepalive, invalid, deletion, limit_notices, extended or other."""
    keys = F.json_object_keys(line)
    p = parse_line(line)
    return (
        F.when(line == F.lit(""), F.lit("keepalive"))
        .when(~is_object(line), F.lit("invalid"))
        .when(F.array_contains(keys, "delete"), F.lit("deletion"))
        .when(F.array_contains(keys, "limit"), F.lit("limit_notices"))
        .when(p["extended_tweet"].isNotNull(), F.lit("extended"))
        .otherwise(F.lit("other"))
    )


CLASSES = ("keepalive", "invalid", "deletion", "limit_notices", "extended", "other")


def cycle_stats(feed: DataFrame, cap: int = CYCLE_CAP) -> DataFrame:
    """Per cycle: lines of each class and how many the relay forwards."""
    classified = feed.select(interval_start("received_at", CYCLE_MINUTES).alias("cycle_start"), line_class(F.col("line")).alias("c"))
    counts = [F.count_if(F.col("c") == F.lit(c)).alias(c) for c in CLASSES]
    return (
        classified.groupBy("cycle_start")
        .agg(F.count(F.lit(1)).alias("lines"), *counts)
        .withColumn("forwarded", F.least(F.col("extended"), F.lit(cap)).cast("long"))
        .select("cycle_start", "lines", *CLASSES, "forwarded")
    )


def qualifying(feed: DataFrame) -> DataFrame:
    """``feed_seq, received_at, cycle_start, post_id, value`` of extended lines."""
    line = F.col("line")
    return feed.where(parse_line(line)["extended_tweet"].isNotNull()).select(
        "feed_seq",
        "received_at",
        interval_start("received_at", CYCLE_MINUTES).alias("cycle_start"),
        F.from_json(line, "id BIGINT")["id"].alias("post_id"),
        line.alias("value"),
    )


def cap_per_cycle(lines: DataFrame, cap: int = CYCLE_CAP, already: DataFrame | None = None) -> DataFrame:
    """Keep the earliest lines of each cycle up to ``cap``, after ``already`` forwarded ones.

    The ranking is a salted two-level top-k, so a burst cycle never brings
    more than ``64 * cap`` candidate lines into one task.
    """
    order = [F.col("received_at"), F.col("feed_seq")]
    ranked = top_k_per_group(lines, "cycle_start", order, cap, salt_key=["feed_seq"])
    if already is not None:
        ranked = ranked.join(already, "cycle_start", "left").where(
            F.col("_r") + F.coalesce(F.col("forwarded"), F.lit(0)) <= cap
        ).drop("forwarded")
    return ranked.drop("_r")


def _forwarded_before(spark: SparkSession, sink: str, batch_id: int, cycles: list) -> DataFrame | None:
    """Lines of ``cycles`` that earlier micro-batches forwarded, counted per cycle.

    ``cycles`` is a literal list (a micro-batch spans few cycles), so the
    filter reaches the Parquet reader and files of other cycles are skipped
    by their statistics instead of being read.
    """
    if batch_id == 0 or not cycles or not path_exists(spark, sink):
        return None
    prior = spark.read.parquet(sink).where((F.col("batch_id") < batch_id) & F.col("cycle_start").isin(cycles))
    return prior.groupBy("cycle_start").agg(F.count(F.lit(1)).alias("forwarded"))


def relay_batch(batch: DataFrame, batch_id: int, sink: str, cap: int = CYCLE_CAP) -> None:
    """Forward one micro-batch of feed lines to the sink folder."""
    spark = batch.sparkSession
    lines = qualifying(batch).persist()
    try:
        cycles = [r[0] for r in lines.select("cycle_start").distinct().collect()]
        already = _forwarded_before(spark, sink, batch_id, cycles)
        kept = cap_per_cycle(lines.drop("value"), cap, already).select("feed_seq")  # ranked without their text
        write_batch_once(lines.join(kept, "feed_seq", "left_semi").select(*SINK_COLUMNS), f"{sink}/batch_id={batch_id}")
    finally:
        lines.unpersist()


def start_relay(feed_stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, cap: int = CYCLE_CAP):
    """Start the relay; ``sink`` is a folder of forwarded messages partitioned by batch id."""
    trigger = trigger or {"processingTime": RELAY_TRIGGER}
    return (
        feed_stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda df, batch_id: relay_batch(df, batch_id, sink, cap))
        .start()
    )


def forwarded_messages(spark: SparkSession, sink: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The forwarded lines in ``sink`` as a stream of topic records, which the summarizer reads.

    A record arrives when its line was received, and the line's number serves as its offset.
    """
    reader = spark.readStream.schema(SINK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(sink).select(
        F.lit(0).alias("kafka_partition"),
        F.col("feed_seq").alias("msg_offset"),
        F.lit(POST_TOPIC).alias("topic"),
        F.col("value").cast("binary").alias("value"),
        F.col("received_at").alias("arrived_at"),
    )


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish forwarded messages as unkeyed records of a Kafka topic (needs the connector)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def relay_extended_posts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cap: int = CYCLE_CAP,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the relay over everything landed so far; return the forwarded messages.

    Rerunning with the same ``out_dir`` resumes from the checkpoint.
    """
    prepare_session(spark)
    root = out_dir or run_dir(spark, "relay_extended_posts")
    sink, ckpt = f"{root}/messages", f"{root}/checkpoint"
    feed = read_table_stream(spark, tables_dir, "feed_lines", max_files_per_trigger)
    q = start_relay(feed, sink, ckpt, {"availableNow": True}, cap)
    q.awaitTermination()
    if not path_exists(spark, sink):
        return qualifying(read_feed(spark, tables_dir)).select("feed_seq", "cycle_start", "post_id", "value").limit(0)
    return spark.read.parquet(sink).select("feed_seq", "cycle_start", "post_id", "value")


def relay_cycle_stats(spark: SparkSession, tables_dir: str, cap: int = CYCLE_CAP) -> DataFrame:
    """Per ten-minute cycle: lines of each kind and how many the relay forwards."""
    prepare_session(spark)
    return cycle_stats(read_feed(spark, tables_dir), cap)
