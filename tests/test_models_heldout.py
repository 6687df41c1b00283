"""Model jobs against held-out data and brute-force feature computations."""

import datetime as dt
import math
import os

import pytest

from builders import at, posts
from trendlens.operators import models as M
from trendlens.operators.terms import first_hashtags
from trendlens.plans.live import posts_of


@pytest.fixture(scope="module")
def sf01(data_root):
    path = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("no sf0.1 table set")
    return path


@pytest.mark.parametrize("hour", [14, 22])
def test_forecast_beats_last_hour_on_held_out_hours(spark, sf01, hour):
    series = M.hourly_series(first_hashtags(posts_of(spark, sf01)))
    actual = {(r.hashtag, r.hour_start): r.n for r in series.collect()}
    as_of = dt.datetime(2025, 11, 4, hour)
    rows = M.forecast_next_hour(series, as_of, hot=20).collect()
    assert len(rows) == 20
    model = sum(abs(r.forecast - actual.get((r.hashtag, as_of), 0)) for r in rows)
    naive = sum(abs(r.last_hour - actual.get((r.hashtag, as_of), 0)) for r in rows)
    assert model <= naive


def test_bot_features_match_brute_force(spark):
    # Made-up posting histories: a metronome repeating one text, a bursty human, a single post.
    rows = []
    for i in range(12):
        rows.append({"screen_name": "metronome", "ts": at(10, 0) + dt.timedelta(minutes=10 * i), "full_text": "same text"})
    for m in (0, 1, 2, 3, 44, 45, 130):
        rows.append({"screen_name": "human", "ts": at(10, 0) + dt.timedelta(minutes=m), "full_text": f"text {m}"})
    rows.append({"screen_name": "once", "ts": at(12, 0), "full_text": "hello"})
    got = {r.screen_name: r for r in M.bot_scores(posts(spark, rows)).collect()}

    def expected(name):
        ts = [r["ts"] for r in rows if r["screen_name"] == name]
        texts = [r["full_text"] for r in rows if r["screen_name"] == name]
        blocks = {}
        for t in ts:
            b = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 600
            blocks[b] = blocks.get(b, 0) + 1
        counts = list(blocks.values())
        mean = sum(counts) / len(counts)
        sd = math.sqrt(sum((c - mean) ** 2 for c in counts) / len(counts))
        span = max(blocks) - min(blocks) + 1
        return len(ts), len(blocks) / span, sd / mean, 1 - len(set(texts)) / len(texts)

    for name in ("metronome", "human", "once"):
        n, active, cv, repeat = expected(name)
        r = got[name]
        assert r.posts == n
        assert abs(r.active_share - active) < 1e-12
        assert abs(r.block_cv - cv) < 1e-12
        assert abs(r.repeat_share - repeat) < 1e-12
    assert got["metronome"].score > got["human"].score
    assert all(0.0 <= r.score <= 1.0 for r in got.values())


def test_kmeans_clusters_account_for_every_post(spark, sf0001):
    docs = M.keyword_docs(posts_of(spark, sf0001))
    themes = M.keyword_themes(docs, k=4).collect()
    sizes = {r.cluster: r.posts for r in themes}
    assert sum(sizes.values()) == docs.count()
    assert abs(sum({r.cluster: r.share for r in themes}.values()) - 1.0) < 1e-9
    for c in sizes:
        ranks = sorted(r.word_rank for r in themes if r.cluster == c)
        assert ranks == list(range(1, len(ranks) + 1))


def test_words_of_a_single_post_reach_the_themes(spark):
    # Made-up posts: two groups that share a word each, beside words that no other post has.
    groups = {"harbour": 30, "orchard": 20}
    rows = [(dt.datetime(2025, 11, 4), [name, name, f"{name}{i}"]) for name, n in groups.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "ts timestamp, words array<string>")
    found = M.keyword_themes(docs, k=2, top_words=40).collect()
    for name, n in groups.items():
        cluster = next(r.cluster for r in found if r.word == name)
        words = {r.word: r for r in found if r.cluster == cluster}
        assert set(words) == {name, *(f"{name}{i}" for i in range(n))}
        assert words[name].word_rank == 1 and words[name].posts == n
        assert abs(words[name].weight - math.log(51 / (n + 1))) < 1e-9
        assert abs(words[f"{name}0"].weight - math.log(51 / 2) / n) < 1e-9


def test_topics_count_posts_whose_words_occur_once(spark):
    # Made-up posts without any common word.
    rows = [(dt.datetime(2025, 11, 4, 12), [f"word{i}", f"other{i}"]) for i in range(40)]
    docs = spark.createDataFrame(rows, "ts timestamp, words array<string>")
    found = M.keyword_topics(docs, k=3, max_iter=5).collect()
    assert [r.posts for r in found] == [40] * 3
    assert abs(sum(r.share for r in found) - 1) < 1e-6
    assert all(len(set(r.leading_words)) == 10 for r in found)
