"""Record-level operators: post de-duplication and late-arrival detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import batch_end


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the record with the smallest ``(ts, kafka_partition, msg_offset)``.

    ``copies`` is the number of distinct records carrying the id.  The minimum
    of a struct is a partial + final aggregate, so a post retried many times
    is combined map-side.
    """
    first = F.min(F.struct("ts", "kafka_partition", "msg_offset")).alias("first")
    return (
        posts.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "post_id",
            F.col("first.kafka_partition").alias("kafka_partition"),
            F.col("first.msg_offset").alias("msg_offset"),
            F.col("first.ts").alias("ts"),
            "copies",
        )
    )


def newest_before(records: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Records with ``max_before``, the newest arrival ahead of each in its partition (null for the first).

    ``max_before`` is the largest ``arrived_at`` among records of the same
    partition at a smaller offset.  A topic partition can hold billions of
    records, so the running maximum is never computed in one task per
    partition: offsets are cut into blocks, each block's maximum is found by
    aggregation, a prefix maximum over the (few) blocks gives the carry-in,
    and the running maximum inside a block runs per ``(partition, block)``.

    Input columns: ``kafka_partition, msg_offset, arrived_at`` (distinct records).
    """
    blocked = records.withColumn("block", F.floor(F.col("msg_offset") / F.lit(block_size)))
    block_max = blocked.groupBy("kafka_partition", "block").agg(F.max("arrived_at").alias("bmax"))
    prior = Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("kafka_partition", "block", F.max("bmax").over(prior).alias("carry"))
    inner = Window.partitionBy("kafka_partition", "block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("inner_max", F.max("arrived_at").over(inner))
    found = running.join(carry, ["kafka_partition", "block"], "left")
    return found.select(*records.columns, F.greatest("inner_max", "carry").alias("max_before"))


def seconds_between(earlier: str, later: str) -> Column:
    """Seconds from one timestamp to another, with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def late_arrivals(records: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Records that arrive more than ``threshold_seconds`` behind the newest earlier record of their partition."""
    late = newest_before(records).withColumn("lateness_seconds", seconds_between("arrived_at", "max_before"))
    return late.where(F.col("lateness_seconds") > F.lit(float(threshold_seconds)))


def summary_lateness(records: DataFrame) -> DataFrame:
    """Per five-minute batch, how far the partition had moved past its end when the batch's last posts came.

    ``records`` are distinct topic records: ``kafka_partition, msg_offset, arrived_at, is_post``, where only extended posts count.
    """
    posts = newest_before(records).where("is_post").withColumn("batch_ts", batch_end("arrived_at"))
    late = F.col("max_before") >= F.col("batch_ts")
    delay = F.when(late, seconds_between("batch_ts", "max_before")).otherwise(F.lit(0.0))
    return posts.groupBy("batch_ts").agg(F.count("*").alias("posts"), F.count_if(late).alias("late_posts"), F.max(delay).alias("max_delay_seconds"))
