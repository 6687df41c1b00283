"""Posting floods: authors with several posts in a few minutes.

Time is cut into blocks as wide as a flood may last.  A flood lies in one block or two neighbours, and of a block only
the first and the last few different posts matter for it.  So a busy author counts for a few rows per block, cut down
before any shuffle, and no task sees all posts of one author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import MICROS_PER_SECOND, utc_date

FLOOD_POSTS = 5
FLOOD_MINUTES = 5


def floods(posts: DataFrame, size: int = FLOOD_POSTS, minutes: int = FLOOD_MINUTES) -> DataFrame:
    """``screen_name, day, first_ts, last_ts``: per author and UTC day one run of ``size`` posts less than ``minutes`` apart.

    ``posts`` has ``screen_name, post_id, ts``.  Records of one post count once, at any of their times.  A run belongs to
    the day of its last post; of several the one that ends first is given.
    """
    width = minutes * 60 * MICROS_PER_SECOND
    block = F.floor(F.unix_micros("ts") / width)
    named = posts.where("screen_name is not null and post_id is not null")
    each = named.groupBy("screen_name", block.alias("block"), "post_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))

    def edge(order: list, ts: str, shift: int) -> DataFrame:
        """The outermost posts of each block, as seen from the block ``shift`` later."""
        rank = F.row_number().over(Window.partitionBy("screen_name", "block").orderBy(*order, "post_id"))
        rows = each.withColumn("rank", rank).where(F.col("rank") <= size)
        own = F.lit(shift == 0).alias("own")
        return rows.select("screen_name", (F.col("block") + shift).alias("block"), F.struct(F.col(ts).alias("ts"), own, "post_id").alias("post"))

    met = edge(["first"], "first", 0).union(edge([F.desc("last")], "last", 1))
    latest_first = F.sort_array(F.collect_list("post"), asc=False)
    runs = met.groupBy("screen_name", "block").agg(latest_first.alias("posts")).select("screen_name", "posts", F.explode("posts").alias("end"))
    end = F.col("end")

    def joins(post: Column) -> Column:
        """Whether a post is part of the run that ends with ``end``; one sent again since the block before counts once."""
        again = F.exists("posts", lambda x: x["own"] & (x["post_id"] == post["post_id"]) & (x["ts"] <= end["ts"]))
        close = (post["ts"] <= end["ts"]) & (F.unix_micros(post["ts"]) > F.unix_micros(end["ts"]) - width)
        return close & (post["post_id"] != end["post_id"]) & (post["own"] | ~again)

    others = F.filter("posts", joins)
    found = runs.where(end["own"]).select("screen_name", end["ts"].alias("last_ts"), F.get(others, size - 2)["ts"].alias("first_ts"))
    first = F.min(F.struct("last_ts", "first_ts")).alias("run")
    return (
        found.where("first_ts is not null")
        .groupBy("screen_name", utc_date("last_ts").alias("day"))
        .agg(first)
        .select("screen_name", "day", "run.first_ts", "run.last_ts")
    )
