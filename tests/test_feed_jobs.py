"""Feed, mention and lateness jobs against plain-Python versions, also on tables with nulls and repeated rows."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from trendlens.operators import reports as R
from trendlens.operators.summaries import all_summaries
from trendlens.plans import explore, feed
from trendlens.sources.messages import decode_posts
from trendlens.sources.tables import read_feed, read_topic
from trendlens.streaming import lateness, relay


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _object(text):
    def refuse(name):
        raise ValueError(name)

    try:
        found = json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def _at(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _id(value, *path):
    found = _at(value, *path)
    return found if type(found) is int and abs(found) < 2**63 else None


def _feed(spark, tables):
    return [(r.feed_seq, r.received_at, _object(r.line)) for r in read_feed(spark, tables).collect()]


def _records(spark, tables):
    rows = read_topic(spark, tables).collect()
    return {(r.kafka_partition, r.msg_offset): (r.arrived_at, _object(r.value and r.value.decode())) for r in rows}


def test_retweet_spread(spark, tables):
    found = defaultdict(list)
    for seq, at, post in _feed(spark, tables):
        if (original := _id(post, "retweeted_status", "id")) is not None:
            found[original].append((at, seq, post))
    expected = {
        i: (
            _at(min(rows, key=lambda r: r[:2])[2], "retweeted_status", "user", "screen_name"),
            len({_id(r[2], "id") for r in rows} - {None}),
            len({_at(r[2], "user", "screen_name") for r in rows} - {None}),
            min(r[0] for r in rows),
            max(r[0] for r in rows),
        )
        for i, rows in found.items()
    }
    assert {r[0]: tuple(r[1:]) for r in feed.retweet_spread(spark, tables).collect()} == expected


def test_purge_deleted_posts(spark, tables):
    lines = _feed(spark, tables)
    deleted = {_id(x, "delete", "status", "id") for _, _, x in lines if x and "delete" in x} - {None}
    posts = [(0, x) for _, _, x in lines if x is not None and "delete" not in x and "limit" not in x]
    posts += [(1, x) for _, x in _records(spark, tables).values() if x is not None]
    expected = defaultdict(lambda: [0, 0])
    for source, x in posts:
        if not deleted & {_id(x, "id"), _id(x, "retweeted_status", "id")} and _id(x, "id") is not None:
            expected[_id(x, "id")][source] += 1
    assert {r[0]: list(r[1:]) for r in feed.purge_deleted_posts(spark, tables).collect()} == expected


def test_deletion_notices_name_only_integer_ids(spark, tmp_path):
    # Lines made up for the test: ids as text, too large or fractional, retweets and a notice that comes last.
    lines = ['{"id":1}', '{"id":"1"}', '{"id":2,"retweeted_status":{"id":1}}', '{"id":3,"retweeted_status":{"id":"1"}}', '{"id":4.0}', '{"id":99999999999999999999}', "", "{bad",
             '{"id":5,"user":"bob","retweeted_status":"1"}', '{"delete":{"status":{"id":1}}}', '{"delete":{"status":{"id":"5"}}}', '{"id":3,"limit":{}}']
    at = dt.datetime(2025, 11, 4, 13)
    spark.createDataFrame([(i, at, x) for i, x in enumerate(lines)], "feed_seq long, received_at timestamp, line string").write.parquet(f"{tmp_path}/feed_lines.parquet")
    empty = "msg_offset long, kafka_partition int, topic string, value binary, arrived_at timestamp"
    spark.createDataFrame([], empty).write.parquet(f"{tmp_path}/topic_messages.parquet")
    rows = feed.purge_deleted_posts(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 1, 0), (5, 1, 0)]
    assert read_feed(spark, str(tmp_path / "out")).count() == len(lines) - 2


def test_watchlist_companions(spark, tables):
    posts = decode_posts(read_topic(spark, tables)).where("is_extended and full_text is not null")
    held = {kind: defaultdict(set) for kind in ("keyword", "watched")}
    for kind, rows, column in (("keyword", explore.TM.keyword_tokens(posts), "word"), ("watched", explore.TM.watchlist_tokens(posts), "keyword")):
        for r in rows.collect():
            held[kind][r[column]].add((r.kafka_partition, r.msg_offset))
    n = posts.count()
    expected = {}
    for a, one in held["watched"].items():
        for b, two in held["keyword"].items():
            if a != b and one & two:
                expected[a, b] = (len(one & two), pytest.approx(len(one & two) * n / (len(one) * len(two))))
    assert {(r[0], r[1]): (r[2], r[3]) for r in explore.watchlist_companions(spark, tables).collect()} == expected


def test_account_influence(spark, tables):
    weights = Counter()
    for _, x in _records(spark, tables).values():
        author = _at(x, "user", "screen_name")
        mentions = _at(x, "extended_tweet", "entities", "user_mentions") or []
        weights.update((author, m) for m in {_at(m, "screen_name") for m in mentions} - {None, author} if author is not None)
    names = sorted({n for pair in weights for n in pair})
    w = np.zeros((len(names), len(names)))
    for (u, v), x in weights.items():
        w[names.index(u), names.index(v)] = x
    out = w.sum(axis=1, keepdims=True)
    step = np.where(out > 0, w / np.maximum(out, 1), 1 / max(len(names), 1))
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / max(len(names), 1)))
    expected = {n: (pytest.approx(r, rel=1e-4), int((w[:, i] > 0).sum())) for i, (n, r) in enumerate(zip(names, ranks))}
    assert {r[0]: (r[1], r[2]) for r in explore.account_influence(spark, tables).collect()} == expected


def test_summary_lateness(spark, tables):
    newest, expected = {}, {}
    for (partition, _), (at, x) in sorted(_records(spark, tables).items(), key=lambda r: r[0]):
        if _at(x, "extended_tweet") is not None:
            end = at - (at - dt.datetime(2025, 1, 1)) % dt.timedelta(minutes=5) + dt.timedelta(minutes=5)
            late = partition in newest and newest[partition] >= end
            delay = (newest[partition] - end).total_seconds() if late else 0.0
            n, m, most = expected.get(end, (0, 0, 0.0))
            expected[end] = (n + 1, m + late, max(most, delay))
        newest[partition] = max(at, newest.get(partition, at))
    found = lateness.stream_summaries_lateness(spark, tables).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_feed_to_reports(spark, sf0001, tmp_path):
    as_of = "2025-11-04 14:00:00"
    args = {"out_dir": str(tmp_path), "database": "feed_to_reports_test", "as_of": as_of}
    lines = relay.qualifying(read_feed(spark, sf0001))
    topic = lines.selectExpr("0 as kafka_partition", "feed_seq as msg_offset", "cast(value as binary) as value", "received_at as arrived_at")
    stored = all_summaries(decode_posts(topic))
    expected = []
    for kind, lookback in feed.REPORT_LOOKBACK.items():
        expected += [(kind, *r) for r in R.trending(stored.where(f"kind = '{kind}'"), "term", as_of, lookback).collect()]
    for _ in range(2):
        assert sorted(tuple(r) for r in feed.feed_to_reports(spark, sf0001, **args).collect()) == sorted(expected)
