"""Laws and odd rows of the ranking, overlap, audience, cube, audit and SQL jobs; all rows are made up for the tests."""

import random

import builders as B
import pytest
from oracle_compare import duck_connection, duck_rows
from pyspark.sql import functions as F
from trendlens.operators.history import drift
from trendlens.operators.sessions import overlaps
from trendlens.operators.sketches import audience_overlaps
from trendlens.plans import explore, feed, live, sql_functions
from trendlens.plans import oracle_sql as O


def test_sessions_that_touch_or_last_long(spark):
    spans = [("b", "x", 10, 12), ("a", "x", 12, 13), ("d", "x", 13, 14), ("c", "x", 1, 23), ("e", "y", 1, 23)]
    rows = [(name, tag, B.at(start, 0), B.at(end, 0)) for name, tag, start, end in spans]
    held = spark.createDataFrame(rows, "screen_name STRING, hashtag STRING, session_start TIMESTAMP, session_end TIMESTAMP")
    found = {(r.author_a, r.author_b): (r.overlaps, r.shared_seconds) for r in overlaps(held).collect()}
    hour = 3600.0
    assert found == {("a", "b"): (1, 0.0), ("a", "c"): (1, hour), ("a", "d"): (1, 0.0), ("b", "c"): (1, 2 * hour), ("c", "d"): (1, hour)}


def test_audience_estimates_stay_within_bounds(spark, sf001):
    exact = {r[:2]: r[2:] for r in duck_rows(duck_connection(sf001), O.AUDIENCE_OVERLAPS)}
    found = explore.hashtag_audience_overlap(spark, sf001).collect()
    assert len(found) == 45
    for a, b, shared, either in found:
        assert max(abs(shared - exact[a, b][0]), abs(either - exact[a, b][1])) <= 0.05 * exact[a, b][1]
    names = [spark.range(lo, hi).select(F.lit(tag).alias("hashtag"), F.col("id").cast("string").alias("screen_name")) for tag, lo, hi in (("a", 0, 300_000), ("b", 200_000, 900_000), ("c", 950_000, 950_002))]
    large = {(r.tag_a, r.tag_b): (r.shared_est, r.either_est) for r in audience_overlaps(names[0].union(names[1]).union(names[2])).collect()}
    for pair, shared, either in ((("a", "b"), 100_000, 900_000), (("a", "c"), 0, 300_002), (("b", "c"), 0, 700_002)):
        assert max(abs(large[pair][0] - shared), abs(large[pair][1] - either)) <= 0.05 * either


def test_cube_tells_missing_languages_from_subtotals(spark, tmp_path):
    lines = ['{"lang":"en"}', '{"lang":"5"}', '{"lang":5}', '{"lang":null,"extended_tweet":{}}', '{"lang":["en"]}', '{"lang":"true"}', '{"lang":true}', '{"delete":null}', "", '{"lang":"en"}}']
    rows = [(i, B.at(13, 0), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "feed_seq BIGINT, received_at TIMESTAMP, line STRING").write.parquet(f"{tmp_path}/feed_lines.parquet")
    found = feed.volume_cube(spark, str(tmp_path)).collect()
    assert {r.lang: r.posts for r in found if r.all_days and r.all_kinds and not r.all_langs} == {"en": 1, "5": 1, "true": 1, None: 4}
    for flags in {(r.all_days, r.all_langs, r.all_kinds) for r in found}:
        assert sum(r.posts for r in found if (r.all_days, r.all_langs, r.all_kinds) == flags) == 7


def test_adding_the_differences_makes_both_sides_equal(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "term STRING, total INT")
    recomputed = spark.createDataFrame([("a", 1), (None, 2), ("b", 4)], "term STRING, total INT")
    found = drift(stored, recomputed)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, 1), ("b", 3, 1, 0), ("b", 4, 0, 1)]
    missing = found.withColumn("n", F.col("stored_rows") - F.col("recomputed_rows"))
    more = [missing.where(F.col("n") * sign > 0).select("term", "total", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("n")))).drop("col") for sign in (-1, 1)]
    assert drift(stored.union(more[0]), recomputed.union(more[1])).isEmpty()


@pytest.mark.parametrize("hours,size,rows", [(1, 10, 10), (1, 3, 3), (1, 0, 0), (0, 10, None)])
def test_sql_function_gives_the_report(spark, sf001, hours, size, rows):
    sql_functions.register_trending(spark, sf001)
    found = [tuple(r) for r in spark.sql(f"SELECT * FROM trending(TIMESTAMP'{live.LIVE_AS_OF}', {hours}, {size}) ORDER BY total DESC, hashtag").collect()]
    if rows is not None:
        assert found == [tuple(r) for r in live.trending_hashtags(spark, sf001).collect()][:rows]
    assert spark.sql("SELECT * FROM trending(TIMESTAMP'2001-01-01 00:00:00', 1, 10)").isEmpty()
