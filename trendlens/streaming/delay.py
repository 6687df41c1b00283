"""How long forwarded feed lines take to appear in the topic: a join of two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import prepare_session, run_dir, write_batch_once
from ..operators.records import seconds_between
from ..sources.messages import parse_object
from ..sources.streams import read_table_stream
from ..sources.tables import POST_TOPIC
from . import relay

MATCHES = "feed_seq BIGINT, published_at TIMESTAMP, batch_id BIGINT"


def start_matching(
    lines: DataFrame, records: DataFrame, sink: str, checkpoint: str, longest: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Write a row to ``sink`` for each line and each record of its post that arrived no earlier, whichever comes first.

    ``lines`` streams ``feed_seq, post_id, received_at`` and ``records`` streams ``record_id, ts``.  Both are kept as the
    join's state: for ever, so that everything counts however late, or with ``longest`` (such as ``'2 hours'``) only as
    long as a record may follow its line.
    """
    meets = (F.col("post_id") == F.col("record_id")) & (F.col("ts") >= F.col("received_at"))
    if longest:
        lines, records = lines.withWatermark("received_at", longest), records.withWatermark("ts", longest)
        meets &= F.col("ts") <= F.col("received_at") + F.expr(f"INTERVAL {longest}")
    return (
        lines.join(records, meets)
        .select("feed_seq", F.col("ts").alias("published_at"))
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": relay.RELAY_TRIGGER}))
        .foreachBatch(lambda batch, i: write_batch_once(batch, f"{sink}/batch_id={i}") and None)
        .start()
    )


def feed_to_topic_delay(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, longest: str | None = None
) -> DataFrame:
    """For each line that the relay forwards, when its post first appeared in the topic and after how many seconds.

    Lines that never appear have nulls.  Rerunning with the same ``out_dir`` takes in what is new in either table.
    """
    prepare_session(spark)
    root, once = out_dir or run_dir(spark, "feed_to_topic_delay"), {"availableNow": True}
    sink, matches = f"{root}/messages", f"{root}/matches"
    feed = read_table_stream(spark, tables_dir, "feed_lines", max_files_per_trigger)
    relay.start_relay(feed, sink, f"{root}/relay", once).awaitTermination()
    forwarded = spark.readStream.schema(relay.SINK_SCHEMA)
    if max_files_per_trigger:
        forwarded = forwarded.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = forwarded.parquet(sink).select("feed_seq", "post_id", "received_at").where("post_id is not null")
    topic = read_table_stream(spark, tables_dir, "topic_messages", max_files_per_trigger).where(F.col("topic") == POST_TOPIC)
    post = parse_object(F.col("value").cast("string"), "id BIGINT")
    records = topic.select(post["id"].alias("record_id"), F.col("arrived_at").alias("ts")).where("record_id is not null")
    start_matching(lines, records, matches, f"{root}/matching", longest, once).awaitTermination()
    first = spark.read.schema(MATCHES).parquet(matches).groupBy("feed_seq").agg(F.min("published_at").alias("published_at"))
    all_lines = spark.read.schema(relay.SINK_SCHEMA).parquet(sink).select("feed_seq", "post_id", "received_at")
    return all_lines.join(first, "feed_seq", "left").withColumn("delay_seconds", seconds_between("received_at", "published_at"))
