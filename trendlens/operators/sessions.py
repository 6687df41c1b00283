"""Author sessions: runs of posts separated by more than a gap of silence.

Time is cut into aligned blocks as wide as the gap.  Two posts in one block
are less than a gap apart, so no session can break inside a block: each
``(author, block)`` collapses to ``(first, last, posts)`` with a plain
partial + final aggregate, which absorbs a hot author map-side.  Sessions are
then stitched from the per-block rows with a window per author; an author has
at most one row per block, so that window is bounded by the time span, not by
how much the author posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import MICROS_PER_SECOND


def session_blocks(posts: DataFrame, gap_minutes: int = 10, author: str = "screen_name", ts: str = "ts") -> DataFrame:
    """``a, block, first, last, n, sid``: each author's posts per block, with the number of their session."""
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    blocks = (
        posts.select(F.col(author).alias("a"), F.col(ts).alias("t"))
        .where(F.col("a").isNotNull())
        .groupBy("a", F.floor(F.unix_micros("t") / F.lit(gap_us)).alias("block"))
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("a").orderBy("first")
    prev_last = F.lag("last").over(w)
    starts = blocks.withColumn(
        "new",
        F.when(prev_last.isNull(), 1)
        .when(F.unix_micros("first") - F.unix_micros(prev_last) > F.lit(gap_us), 1)
        .otherwise(0),
    )
    return starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def sessions(posts: DataFrame, gap_minutes: int = 10, author: str = "screen_name", ts: str = "ts") -> DataFrame:
    """``screen_name, session_start, session_end, posts``.

    A post starts a new session when it comes more than ``gap_minutes`` after
    the author's previous post; exactly ``gap_minutes`` stays in the session.
    """
    return (
        session_blocks(posts, gap_minutes, author, ts)
        .groupBy("a", "sid")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").cast("long").alias("posts"))
        .select(F.col("a").alias(author), "session_start", "session_end", "posts")
    )


def session_hashtags(posts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """``screen_name, hashtag, session_start, session_end``: the first hashtags that each session's posts have."""
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    whole = Window.partitionBy("a", "sid")
    spans = session_blocks(posts, gap_minutes).select(
        F.col("a").alias("screen_name"), "block", F.min("first").over(whole).alias("session_start"), F.max("last").over(whole).alias("session_end")
    )
    block = F.floor(F.unix_micros("ts") / F.lit(gap_us)).alias("block")
    tags = posts.select("screen_name", block, F.get("hashtags", 0).alias("hashtag")).where("hashtag is not null").distinct()
    return tags.join(spans, ["screen_name", "block"]).drop("block").distinct()


def overlaps(held: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """``author_a, author_b, hashtag, overlaps, shared_seconds`` for authors with sessions at the same time that share a hashtag.

    Of two sessions that overlap, one starts while the other goes on.  So each stands once in the time bucket where it
    starts and once in every bucket that it covers, and a pair meets exactly once, in the bucket of the later start.
    """
    width = bucket_minutes * 60 * MICROS_PER_SECOND
    first, last = (F.floor(F.unix_micros(ts) / width) for ts in ("session_start", "session_end"))
    session = [F.col("screen_name").alias("name"), F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end")]
    going = held.select("hashtag", F.explode(F.sequence(first, last)).alias("bucket"), F.struct(*session).alias("x"))
    starting = held.select("hashtag", first.alias("bucket"), F.struct(*session).alias("y"))
    x, y = F.col("x"), F.col("y")
    earlier = (x["start"] < y["start"]) | ((x["start"] == y["start"]) & (x["name"] < y["name"]))
    met = going.join(starting, ["hashtag", "bucket"]).where((x["name"] != y["name"]) & (y["start"] <= x["end"]) & earlier)
    both = (F.least(x["end"], y["end"]) - y["start"]).alias("both")
    pairs = met.select(F.least(x["name"], y["name"]).alias("author_a"), F.greatest(x["name"], y["name"]).alias("author_b"), "hashtag", both)
    return pairs.groupBy("author_a", "author_b", "hashtag").agg(
        F.count("*").alias("overlaps"), (F.sum("both") / F.lit(float(MICROS_PER_SECOND))).alias("shared_seconds")
    )
