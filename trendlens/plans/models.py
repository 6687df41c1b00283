"""Model jobs: keyword themes, keyword topics, hashtag volume forecasts and bot scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.timegrid import half_open, to_timestamp_literal
from ..operators import models as M
from ..operators.terms import first_hashtags
from ..sources.tables import read_history
from .live import LIVE_AS_OF, posts_of


def keyword_kmeans(
    spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF, hours: int = 24, k: int = 8
) -> DataFrame:
    """Themes behind the trending words: k-means over the keyword vectors of a period's posts."""
    hi = to_timestamp_literal(as_of)
    posts = posts_of(spark, tables_dir).where(half_open("ts", hi - dt.timedelta(hours=hours), hi))
    return M.keyword_themes(M.keyword_docs(posts), k=k)


def keyword_topics(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Latent topics over keyword occurrences, with each topic's leading words and daily share."""
    return M.keyword_topics(M.keyword_docs(posts_of(spark, tables_dir)), k=k)


def hashtag_volume_forecast(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF, hot: int = 20) -> DataFrame:
    """Forecast each hot hashtag's posts in the hour after ``as_of`` from stored and live counts."""
    live_tags = first_hashtags(posts_of(spark, tables_dir))
    stored = read_history(spark, tables_dir, "hashtag").select("hashtag", "total", "batch_ts", "batch_date", "batch_id")
    series = M.hourly_series(live_tags, stored)
    return M.forecast_next_hour(series, to_timestamp_literal(as_of), hot=hot)


def bot_author_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How bot-like each author posts (volume, regularity, repeated text), as a 0..1 score."""
    return M.bot_scores(posts_of(spark, tables_dir))
