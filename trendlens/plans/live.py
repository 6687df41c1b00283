"""Jobs over the landed topic: decoding, tokens, per-batch summaries and reports.

Every job has the form ``job(spark, tables_dir, ...)`` and returns a
DataFrame; parameters default to the anchors the trend reports use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import prepare_session, run_dir
from ..functions.timegrid import half_open, to_timestamp_literal, utc_date
from ..operators import reports as R
from ..operators import summaries as S
from ..operators import terms as TM
from ..operators.records import dedupe_posts as _dedupe_posts
from ..sources.messages import decode_posts as _decode_posts
from ..sources.messages import POST_COLUMNS, decode_records, extended_only, quarantine_records
from ..sources.tables import read_topic

# Anchor of the live trailing-range reports (UTC).
LIVE_AS_OF = "2025-11-04 14:00:00"
# The watchlist report is taken at 14:00 on each live day (UTC).
LIVE_DAY_ANCHORS = ("2025-11-03 14:00:00", "2025-11-04 14:00:00", "2025-11-05 14:00:00")


def posts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded posts (all kinds) of the landed topic."""
    prepare_session(spark)
    return _decode_posts(read_topic(spark, tables_dir))


def records_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with the extra fields ``lang`` and ``created_at``."""
    prepare_session(spark)
    return decode_records(read_topic(spark, tables_dir))


def decode_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the topic into a posts table and set undecodable records aside.

    Writes ``posts`` (partitioned by the UTC date of ``ts``, so later jobs
    prune to the days they read) and ``quarantine`` (raw value included) as
    Parquet tables under ``out_dir`` (a fresh run folder by default) and
    returns the posts table as written.
    """
    prepare_session(spark)
    out = out_dir or run_dir(spark, "decode_posts")
    topic = read_topic(spark, tables_dir)
    quarantine_records(topic).write.mode("errorifexists").parquet(f"{out}/quarantine")
    posts = _decode_posts(topic).withColumn("ts_date", utc_date("ts"))
    posts.write.mode("errorifexists").partitionBy("ts_date").parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts").select(*POST_COLUMNS)


def quarantine_corrupt_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct post-topic records that cannot be decoded, with the reason.

    The records, raw value included, are written to their own table so they
    can be inspected and replayed; the listing omits the raw bytes.
    """
    prepare_session(spark)
    out = out_dir or run_dir(spark, "quarantine")
    quarantine_records(read_topic(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("kafka_partition", "msg_offset", "arrived_at", "reason")


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the earliest record and how many records carried it."""
    return _dedupe_posts(extended_only(posts_of(spark, tables_dir)))


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased, space-split tokens of extended posts, one row per token (empty ones included)."""
    return TM.post_tokens(posts_of(spark, tables_dir))


def keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of extended posts that count as keywords (noise, short tokens and stop words dropped)."""
    return TM.keyword_tokens(posts_of(spark, tables_dir))


def watchlist_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of extended posts equal to one of the seven watched words."""
    return TM.watchlist_tokens(posts_of(spark, tables_dir))


def term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All term occurrences, registered as SQL views (one per kind and their union) and read through SQL."""
    views = TM.register_term_views(spark, posts_of(spark, tables_dir))
    return spark.sql(f"SELECT kind, term, kafka_partition, msg_offset, pos, batch_ts FROM {views['all']}")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact occurrences of every term of every kind per five-minute batch, with no top-k cut."""
    return S.term_counts(posts_of(spark, tables_dir)).select("kind", "term", "batch_ts", "total")


def batch_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: posts, extended posts, tagged posts and watchlist hits."""
    return S.batch_volumes(posts_of(spark, tables_dir))


def hashtag_summary(spark: SparkSession, tables_dir: str, k: int = S.TOP_PER_BATCH) -> DataFrame:
    """The five most frequent first hashtags of extended posts per five-minute batch."""
    return S.hashtag_summary(posts_of(spark, tables_dir), k)


def keyword_summary(spark: SparkSession, tables_dir: str, k: int = S.TOP_PER_BATCH) -> DataFrame:
    """The five most frequent keywords of extended posts per five-minute batch."""
    return S.keyword_summary(posts_of(spark, tables_dir), k)


def author_summary(spark: SparkSession, tables_dir: str, k: int = S.TOP_PER_BATCH) -> DataFrame:
    """The five authors with the most extended posts per five-minute batch."""
    return S.author_summary(posts_of(spark, tables_dir), k)


def watchlist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every watched word seen in each five-minute batch."""
    return S.watchlist_summary(posts_of(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 hashtags of the trailing hour, summed from per-batch top-5 lists."""
    return R.trending(S.hashtag_summary(in_live_hour(posts_of(spark, tables_dir), as_of)), "hashtag", as_of, R.ONE_HOUR)


def trending_keywords(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 keywords of the trailing hour, summed from per-batch top-5 lists."""
    return R.trending(S.keyword_summary(in_live_hour(posts_of(spark, tables_dir), as_of)), "word", as_of, R.ONE_HOUR)


def top_authors(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """The 10 most active authors of the trailing 12 hours, from per-batch top-5 lists."""
    posts = in_live_hour(posts_of(spark, tables_dir), as_of, R.TWELVE_HOURS)
    return R.trending(S.author_summary(posts), "screen_name", as_of, R.TWELVE_HOURS)


def watchlist_report(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Watched-word totals of the trailing hour, largest first (exact counts)."""
    return R.trending(S.watchlist_summary(in_live_hour(posts_of(spark, tables_dir), as_of)), "keyword", as_of, R.ONE_HOUR)


def watchlist_by_day(
    spark: SparkSession, tables_dir: str, anchors: Sequence[str | dt.datetime] = LIVE_DAY_ANCHORS
) -> DataFrame:
    """The watchlist report as of 14:00 on each live day."""
    held = [half_open("ts", *live_hour(anchor)) for anchor in anchors]
    posts = posts_of(spark, tables_dir).where(reduce(or_, held, F.lit(False)))
    rep = R.report_at_anchors(S.watchlist_summary(posts), "keyword", anchors, R.ONE_HOUR)
    return rep.select("as_of", "keyword", "total")


def hourly_trending_hashtags(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2025-11-03 01:00:00",
    last: str = "2025-11-06 00:00:00",
) -> DataFrame:
    """The trending-hashtags report as of every full hour, for a trend timeline."""
    anchors = R.hourly_anchors(first, last)
    return R.report_at_anchors(hashtag_summary(spark, tables_dir), "hashtag", anchors, R.ONE_HOUR)


def live_hour(as_of: str | dt.datetime = LIVE_AS_OF, lookback: dt.timedelta = R.ONE_HOUR) -> tuple[dt.datetime, dt.datetime]:
    """Post-time bounds ``[lo, hi)`` of the batches a trailing report covers.

    Batches ``as_of - lookback .. as_of`` hold posts from ``as_of - lookback - 5 min``
    up to but not including ``as_of``.
    """
    hi = to_timestamp_literal(as_of)
    return hi - lookback - dt.timedelta(minutes=5), hi


def in_live_hour(posts: DataFrame, as_of: str = LIVE_AS_OF, lookback: dt.timedelta = R.ONE_HOUR) -> DataFrame:
    """Posts of the batches a trailing report at ``as_of`` covers."""
    lo, hi = live_hour(as_of, lookback)
    return posts.where(half_open("ts", lo, hi))


def exact_trending_hashtags(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 first hashtags of the trailing hour by exact counts over raw posts."""
    return R.exact_top(TM.first_hashtags(in_live_hour(posts_of(spark, tables_dir), as_of)), "hashtag")


def exact_trending_keywords(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 keywords of the trailing hour by exact counts over raw posts."""
    return R.exact_top(TM.keyword_tokens(in_live_hour(posts_of(spark, tables_dir), as_of)), "word")


def exact_top_authors(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """The 10 most active authors of the trailing 12 hours by exact counts."""
    posts = in_live_hour(posts_of(spark, tables_dir), as_of, R.TWELVE_HOURS)
    return R.exact_top(TM.authors(posts), "screen_name")


def all_hashtags_trending(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 hashtags of the trailing hour counting every hashtag of a post."""
    posts = extended_only(in_live_hour(posts_of(spark, tables_dir), as_of))
    tags = posts.select(F.explode("hashtags").alias("hashtag"))
    return R.exact_top(tags, "hashtag")


def truncation_loss(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Per hashtag of the trailing hour: exact count, summed top-5 total, and report membership."""
    posts = in_live_hour(posts_of(spark, tables_dir), as_of)
    exact = (
        TM.first_hashtags(posts)
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("exact_total"))
    )
    summary = S.hashtag_summary(posts)
    truncated = R.sum_totals(R.trailing_range(summary, as_of, R.ONE_HOUR), "hashtag").withColumnRenamed("total", "truncated_total")
    report = R.top_terms(truncated.withColumnRenamed("truncated_total", "total"), "hashtag").select(
        "hashtag", F.lit(True).alias("in_report")
    )
    return (
        exact.join(truncated, "hashtag", "left")
        .join(report, "hashtag", "left")
        .select(
            "hashtag",
            "exact_total",
            F.coalesce("truncated_total", F.lit(0)).cast("long").alias("truncated_total"),
            F.coalesce("in_report", F.lit(False)).alias("in_report"),
        )
    )
