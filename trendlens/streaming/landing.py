"""Decoded posts kept by the streaming jobs, so that a late post can correct an earlier result.

Posts lie in one folder for each hour of arrival and in that in one for each micro-batch, so a trigger opens only the
hours that it needs, however old the stream is.  No watermark is involved: a post counts however late it comes.  A
redelivered record may be stored again, and :func:`landed_posts` drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import path_exists, write_batch_parts
from ..sources.messages import RECORD_KEY, decode_posts
from ..sources.tables import POST_TOPIC

HOUR_FORMAT = "yyyy-MM-dd-HH"
POST_SCHEMA = """kafka_partition INT, msg_offset BIGINT, post_id BIGINT, ts TIMESTAMP, screen_name STRING, is_extended BOOLEAN,
    full_text STRING, hashtags ARRAY<STRING>"""


def hour_of(ts: Column | str) -> Column:
    """The name of an hour's folder."""
    return F.date_format(ts, HOUR_FORMAT)


def land(rows: DataFrame, ts: str, batch_id: int, folder: str) -> list[str]:
    """Store a micro-batch's rows, once, by the hour of ``ts``; return the hours that it has."""
    return write_batch_parts(rows.withColumn("arrived_hour", hour_of(ts)), folder, "arrived_hour", batch_id)


def landed(spark: SparkSession, folder: str, schema: str, values: list[str] | None = None, part: str = "arrived_hour STRING") -> DataFrame:
    """Stored rows with their ``batch_id``, of some hours (or other ``values`` of ``part``) if given; others are not even listed."""
    wanted = [folder] if values is None else [f"{folder}/{part.split()[0]}={value}" for value in values]
    wanted = [path for path in wanted if path_exists(spark, path)]
    schema = f"{schema}, {part}, batch_id BIGINT"
    return spark.read.schema(schema).option("basePath", folder).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def land_posts(messages: DataFrame, batch_id: int, folder: str) -> list[str]:
    """Store the decodable records of one micro-batch, once; return their hours of arrival."""
    return land(decode_posts(messages.where(F.col("topic") == POST_TOPIC)), "ts", batch_id, folder)


def landed_posts(spark: SparkSession, folder: str, hours: list[str] | None = None, last_batch: int | None = None) -> DataFrame:
    """Distinct stored posts, of some arrival ``hours`` and up to a micro-batch if given."""
    posts = landed(spark, folder, POST_SCHEMA, hours)
    if last_batch is not None:
        posts = posts.where(F.col("batch_id") <= last_batch)
    return posts.dropDuplicates(list(RECORD_KEY))


def land_stream(messages: DataFrame, folder: str, checkpoint: str) -> None:
    """Store all posts that have arrived since the last run with this ``checkpoint``."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(lambda batch, batch_id: land_posts(batch, batch_id, folder) and None).start().awaitTermination()
