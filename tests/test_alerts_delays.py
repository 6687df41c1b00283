"""Flood alerts and relay delays: the batch answer in any number of triggers, against reference SQL and brute force."""

import datetime as dt
import random

import builders as B
import pytest
from oracle_compare import diff, duck_connection, duck_rows, spark_rows
from pyspark.sql import functions as F
from test_streams import _split_table

from trendlens.operators.floods import floods
from trendlens.plans import oracle_sql as O
from trendlens.streaming import delay
from trendlens.streaming import floods as alerts


def brute_force(rows, size):
    found = set()
    for name, _, end in rows:
        near = {i for n, i, t in rows if n == name and end - dt.timedelta(minutes=5) < t <= end}
        if len(near) >= size:
            found.add((name, end.date()))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_floods_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2025, 11, 3, 23, 30)
    rows = [(rng.choice("abcdefghij"), rng.randrange(60), start + dt.timedelta(seconds=rng.randrange(7200))) for _ in range(520)]
    rows += [("edge", i, start + dt.timedelta(seconds=75 * i)) for i in range(5)]  # exactly five minutes: no flood
    found = floods(spark.createDataFrame(rows, "screen_name STRING, post_id BIGINT, ts TIMESTAMP"), 5).collect()
    assert {(r.screen_name, r.day) for r in found} == brute_force(rows, 5) and len(found) > 3
    for r in found:
        inside = {i for n, i, t in rows if n == r.screen_name and r.first_ts <= t <= r.last_ts}
        assert len(inside) >= 5 and r.last_ts - r.first_ts < dt.timedelta(minutes=5) and r.day == r.last_ts.date()


@pytest.mark.parametrize("parts", [1, 3])
def test_alerts_in_any_number_of_triggers(spark, data_root, tmp_path, parts):
    tables = f"{data_root}/sf0.1"  # the smaller ones have no floods
    _split_table(spark, tables, str(tmp_path), "topic_messages", ["kafka_partition", "msg_offset"], parts)
    expected = duck_rows(duck_connection(tables), O.FLOODING_AUTHORS)
    assert expected  # there are floods
    for _ in range(2):  # the second run finds nothing new
        found = alerts.author_flood_alerts(spark, str(tmp_path), str(tmp_path / "out"), 1)
        assert not diff(spark_rows(found.select("screen_name", "day")), expected)


def test_alert_comes_with_the_fifth_post_and_once(spark, tmp_path):
    def batch(*posts):
        return B.topic(spark, [(i, B.post_json("ann", "flu", [], i), B.at(hour, minute)) for i, hour, minute in posts])

    steps = [([(1, 13, 58), (2, 13, 59), (3, 14, 0)], 0), ([(9, 20, 0)], 0), ([(4, 14, 1), (3, 14, 1)], 0), ([(5, 14, 2)], 1), ([(6, 14, 2)], 1)]
    for i, (posts, count) in enumerate(steps):
        for _ in range(2):  # a replay changes nothing
            alerts.alert_batch(batch(*posts), i, str(tmp_path))
            assert alerts.read_alerts(spark, str(tmp_path)).count() == count


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_delays_equal_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert not diff(spark_rows(delay.feed_to_topic_delay(spark, folder)), duck_rows(duck_connection(folder), O.FEED_TO_TOPIC_DELAY))


def test_delays_in_many_triggers_and_after_restarts(spark, sf0001, tmp_path):
    expected = spark_rows(delay.feed_to_topic_delay(spark, sf0001))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _split_table(spark, sf0001, tables, "topic_messages", [F.desc("arrived_at")], 2)  # the topic's end comes first
    feed = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    for part in range(2):
        feed.where(F.col("feed_seq") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tables}/feed_lines.parquet")
        found = spark_rows(delay.feed_to_topic_delay(spark, tables, out, 1))
    assert not diff(found, expected)
    bounded = spark_rows(delay.feed_to_topic_delay(spark, sf0001, longest="30 days"))
    assert not diff(bounded, expected)
