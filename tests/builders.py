"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("is_extended", T.BooleanType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

DAY = dt.datetime(2025, 11, 4)


def at(hh: int, mm: int, ss: int = 0, us: int = 0) -> dt.datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss, microsecond=us)


def posts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Posts from dicts; missing fields get defaults, offsets are numbered."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("kafka_partition", 0),
                r.get("msg_offset", i),
                r.get("post_id", i),
                r.get("ts", at(13, 30)),
                r.get("screen_name", "someone"),
                r.get("is_extended", True),
                r.get("full_text", ""),
                r.get("hashtags", []),
            )
        )
    return spark.createDataFrame(out, POSTS_SCHEMA)


def topic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Topic records from ``(offset, value_text_or_None, arrived_at)`` tuples, partition 0."""
    data = [
        (off, 0, "feed.extended", None if v is None else bytearray(v.encode("utf-8")), ts) for off, v, ts in rows
    ]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def post_json(screen_name: str, text: str, tags: list[str], post_id: int = 1) -> str:
    """A minimal extended post payload (made up for the tests)."""
    return json.dumps(
        {
            "id": post_id,
            "user": {"screen_name": screen_name},
            "extended_tweet": {"full_text": text, "entities": {"hashtags": [{"text": t} for t in tags]}},
        },
        indent=2,
    )
