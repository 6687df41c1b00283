"""Reports as SQL table functions, which any query of the session can call by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.terms import first_hashtags
from .live import posts_of

# The posts of a batch come in the five minutes before its end, so the first condition lets the range reach the files.
TRENDING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION trending(as_of TIMESTAMP, hours INT, size INT)
RETURNS TABLE (hashtag STRING, total BIGINT)
RETURN
  WITH counts AS (
    SELECT hashtag, window(ts, '5 minutes').end AS batch_ts, count(*) AS n FROM tagged_posts
    WHERE ts >= trending.as_of - make_dt_interval(0, trending.hours, 5) AND ts < trending.as_of
    GROUP BY ALL
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_ts ORDER BY n DESC, hashtag) AS place FROM counts
    WHERE batch_ts BETWEEN trending.as_of - make_dt_interval(0, trending.hours) AND trending.as_of
  ), totals AS (
    SELECT hashtag, sum(n) AS total FROM ranked WHERE place <= 5 GROUP BY hashtag
  )
  SELECT hashtag, total FROM (SELECT *, row_number() OVER (ORDER BY total DESC, hashtag) AS place FROM totals)
  WHERE place <= trending.size
"""

# Each call has its arguments as literals, so each reads only its own range.
THREE_REPORTS = """
SELECT TIMESTAMP'2025-11-04 14:00:00' AS as_of, 1 AS hours, 10 AS size, hashtag, total FROM trending(TIMESTAMP'2025-11-04 14:00:00', 1, 10)
UNION ALL
SELECT TIMESTAMP'2025-11-05 14:00:00', 12, 10, hashtag, total FROM trending(TIMESTAMP'2025-11-05 14:00:00', 12, 10)
UNION ALL
SELECT TIMESTAMP'2025-11-06 00:00:00', 72, 100, hashtag, total FROM trending(TIMESTAMP'2025-11-06 00:00:00', 72, 100)
"""


def register_trending(spark: SparkSession, tables_dir: str) -> None:
    """Define ``trending(as_of, hours, size)``: the top hashtags of the trailing hours by summed five-minute top-five lists."""
    first_hashtags(posts_of(spark, tables_dir)).createOrReplaceTempView("tagged_posts")
    spark.sql(TRENDING_FUNCTION)


def trending_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashtag report for three times, ranges and lengths, from plain SQL."""
    register_trending(spark, tables_dir)
    return spark.sql(THREE_REPORTS)
