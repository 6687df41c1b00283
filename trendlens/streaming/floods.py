"""Alerts on authors that flood the topic, raised in the trigger that brings the decisive post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import prepare_session, run_dir, write_batch_parts
from ..operators.floods import FLOOD_MINUTES, FLOOD_POSTS, floods
from ..sources.messages import decode_posts, extended_only
from ..sources.streams import read_table_stream
from ..sources.tables import POST_TOPIC
from .landing import hour_of, land, landed

SUMMARY_TRIGGER = "300 seconds"
POSTS = "screen_name STRING, post_id BIGINT, ts TIMESTAMP"
ALERTS = "screen_name STRING, first_ts TIMESTAMP, last_ts TIMESTAMP"


def read_alerts(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """All alerts raised so far, or those of some days: ``screen_name, day, first_ts, last_ts, batch_id``."""
    found = landed(spark, f"{root}/alerts", ALERTS, days, part="day DATE")
    return found.select("screen_name", "day", "first_ts", "last_ts", "batch_id")


def alert_batch(messages: DataFrame, batch_id: int, root: str, size: int = FLOOD_POSTS, minutes: int = FLOOD_MINUTES) -> None:
    """Take in one micro-batch of topic records and raise the alerts that it brings about; a replay raises the same.

    Only its authors are looked at, with their posts of the hours that it touches and the hours beside those.
    """
    spark = messages.sparkSession
    posts = extended_only(decode_posts(messages.where(F.col("topic") == POST_TOPIC))).where("screen_name is not null and post_id is not null")
    hours = land(posts.select("screen_name", "post_id", "ts"), "ts", batch_id, f"{root}/posts")
    if not hours:
        return
    new = landed(spark, f"{root}/posts", POSTS, hours).where(F.col("batch_id") == batch_id).persist()
    try:
        around = [F.col("ts") + F.expr(f"INTERVAL {sign}{minutes} MINUTES") for sign in ("-", "")]
        near = [r[0] for r in new.select(F.explode(F.array(*map(hour_of, around))).alias("hour")).distinct().collect()]
        known = landed(spark, f"{root}/posts", POSTS, sorted({*hours, *near})).where(F.col("batch_id") <= batch_id)
        found = floods(known.join(new.select("screen_name").distinct(), "screen_name", "left_semi"), size, minutes).persist()
        days = [str(r[0]) for r in found.select("day").distinct().collect()]
        before = read_alerts(spark, root, days).where(F.col("batch_id") < batch_id)
        write_batch_parts(found.join(before, ["screen_name", "day"], "left_anti"), f"{root}/alerts", "day", batch_id)
        found.unpersist()
    finally:
        new.unpersist()


def start_alerts(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start raising alerts below ``root``, which also holds the stream's progress and the posts it needs."""
    return (
        messages.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": SUMMARY_TRIGGER}))
        .foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, root))
        .start()
    )


def author_flood_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per author and day with five posts within five minutes, over everything landed so far.

    Rerunning with the same ``out_dir`` takes in what is new.
    """
    prepare_session(spark)
    root = out_dir or run_dir(spark, "author_flood_alerts")
    start_alerts(read_table_stream(spark, tables_dir, "topic_messages", max_files_per_trigger), root, {"availableNow": True}).awaitTermination()
    return read_alerts(spark, root).drop("batch_id")
