"""Continuous forms of the sliding hashtag ranking and of author sessions.

Both land the topic's decoded posts as a stream and rank or split what has landed.  A run takes in only
records that are new since the last one, and a late record counts like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import prepare_session, run_dir
from ..operators.hashtags import hashtag_batch_counts, sliding_top
from ..operators.sessions import sessions
from ..sources.messages import extended_only
from ..sources.streams import read_table_stream
from .landing import land_stream, landed_posts


def _posts(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None) -> DataFrame:
    prepare_session(spark)
    messages = read_table_stream(spark, tables_dir, "topic_messages", max_files_per_trigger)
    land_stream(messages, f"{root}/posts", f"{root}/checkpoint")
    return landed_posts(spark, f"{root}/posts")


def sliding_trending_hashtags_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The sliding top-10 hashtags over a stream: ``window_end, rank, hashtag, total``."""
    root = out_dir or run_dir(spark, "sliding_trending_hashtags_stream")
    return sliding_top(hashtag_batch_counts(_posts(spark, tables_dir, root, max_files_per_trigger)))


def author_sessions_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Author sessions over a stream: ``screen_name, session_start, session_end, posts``."""
    root = out_dir or run_dir(spark, "author_sessions_stream")
    return sessions(extended_only(_posts(spark, tables_dir, root, max_files_per_trigger)))
