"""Landed tables: the topic, the sample feed and the stored summary histories.

Each landed table is a Parquet dataset named ``<name>.parquet`` inside a
tables folder.  Readers only declare what they need; Catalyst pushes the
topic filter and the column selection into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic that carries posts; the other topic only carries timer ticks.
POST_TOPIC = "feed.extended"

# Summary kinds, the stored history table of each, and its term column.
KINDS = ("hashtag", "keyword", "author", "watchlist")
HISTORY_TABLE = {
    "hashtag": "hashtag_history",
    "keyword": "keyword_history",
    "author": "author_history",
    "watchlist": "watchlist_history",
}
TERM_COLUMN = {
    "hashtag": "hashtag",
    "keyword": "word",
    "author": "screen_name",
    "watchlist": "keyword",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of the landed table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, topic: str | None = POST_TOPIC) -> DataFrame:
    """Landed topic records, restricted to one topic (pushed into the scan)."""
    df = read_table(spark, tables_dir, "topic_messages")
    return df.where(F.col("topic") == topic) if topic is not None else df


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sample-feed lines: ``feed_seq, received_at, line``."""
    return read_table(spark, tables_dir, "feed_lines")


def read_history(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """One stored summary history with its own term column name."""
    return read_table(spark, tables_dir, HISTORY_TABLE[kind])


def tag_history(df: DataFrame, kind: str, with_batch_id: bool = True) -> DataFrame:
    """Rename a history's term column to ``term`` and add its ``kind``."""
    cols = [
        F.lit(kind).alias("kind"),
        F.col(TERM_COLUMN[kind]).alias("term"),
        F.col("total").cast("long").alias("total"),
        F.col("batch_ts"),
        F.col("batch_date"),
    ]
    if with_batch_id:
        cols.append(F.col("batch_id").cast("long").alias("batch_id"))
    return df.select(*cols)


def read_histories(spark: SparkSession, tables_dir: str, with_batch_id: bool = True) -> DataFrame:
    """All four histories as one relation ``kind, term, total, batch_ts, batch_date[, batch_id]``."""
    parts = [tag_history(read_history(spark, tables_dir, k), k, with_batch_id) for k in KINDS]
    return reduce(DataFrame.unionByName, parts)
