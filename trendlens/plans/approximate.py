"""Approximate and sampled jobs: sketches where exact counting would not pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timegrid import batch_end, interval_start
from ..operators import sketches as SK
from ..operators import terms as TM
from ..sources.messages import created_at_ts, extended_only
from .live import LIVE_AS_OF, in_live_hour, posts_of, records_of

HOUR_MINUTES = 60
CYCLE_MINUTES = 10


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five-minute batch, an HLL estimate of distinct authors of extended posts."""
    posts = extended_only(posts_of(spark, tables_dir)).select(batch_end("ts").alias("batch_ts"), "screen_name")
    return SK.distinct_estimate(posts, "batch_ts", "screen_name").withColumnRenamed("est", "authors_est")


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per hour, the first hashtags taking at least one percent of the hour's first hashtags."""
    tags = TM.first_hashtags(posts_of(spark, tables_dir)).select(
        interval_start("ts", HOUR_MINUTES).alias("hour_start"), "hashtag"
    )
    return SK.heavy_hitters(tags, "hour_start", "hashtag", min_share=min_share, report_share=0.75 * min_share)


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival, approximate median, 90th and 99th percentile of the post delay."""
    recs = extended_only(records_of(spark, tables_dir))
    created = created_at_ts("created_at")
    lags = recs.select(
        interval_start("ts", HOUR_MINUTES).alias("hour_start"),
        ((F.unix_micros("ts") - F.unix_micros(created)).cast("double") / F.lit(1_000_000.0)).alias("lag"),
    )
    return SK.lag_quantiles(lags, "hour_start", "lag")


def approx_trending_keywords(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 keywords of the trailing hour: sketch-proposed candidates, counted in one filtered pass."""
    occ = TM.keyword_tokens(in_live_hour(posts_of(spark, tables_dir), as_of)).select("word")
    return SK.approx_top_verified(occ, "word")


def sampled_keyword_shares(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = LIVE_AS_OF,
    fraction: float = 0.1,
    min_share: float = 0.005,
    seed: int | None = None,
) -> DataFrame:
    """Keyword shares of the trailing hour estimated from a ten percent sample of records."""
    seed = SK.new_seed() if seed is None else seed
    posts = in_live_hour(posts_of(spark, tables_dir), as_of)
    sampled = TM.keyword_tokens(SK.bernoulli_sample(posts, fraction, seed))
    counts = sampled.groupBy("word").agg(F.count(F.lit(1)).alias("sampled"))
    m = counts.agg(F.sum("sampled")).first()[0] or 0
    if m == 0:
        return counts.select("word", "sampled", F.lit(0.0).alias("est_share")).limit(0)
    return counts.select("word", "sampled", (F.col("sampled") / F.lit(float(m))).alias("est_share")).where(
        F.col("est_share") >= F.lit(min_share)
    )


def reservoir_sample_per_cycle(
    spark: SparkSession, tables_dir: str, size: int = 100, seed: int | None = None
) -> DataFrame:
    """A uniform random sample of up to ``size`` extended records per ten-minute cycle."""
    seed = SK.new_seed() if seed is None else seed
    recs = extended_only(posts_of(spark, tables_dir)).select(
        interval_start("ts", CYCLE_MINUTES).alias("cycle_start"), "kafka_partition", "msg_offset"
    )
    return SK.uniform_sample_per_group(recs, "cycle_start", size, seed)
