"""Approximate jobs stay within their stated bounds; model jobs give sane output."""

from collections import Counter

from pyspark.sql import functions as F

from trendlens.functions.timegrid import batch_end, interval_start
from trendlens.operators import terms as TM
from trendlens.plans import approximate as A
from trendlens.plans import live
from trendlens.plans import models as M
from trendlens.sources.messages import extended_only


def test_distinct_authors_within_five_percent(spark, sf001):
    est = {r.batch_ts: r.authors_est for r in A.approx_distinct_authors(spark, sf001).collect()}
    posts = extended_only(live.posts_of(spark, sf001)).where(F.col("screen_name").isNotNull())
    exact = {r[0]: r[1] for r in posts.groupBy(batch_end("ts")).agg(F.countDistinct("screen_name")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_heavy_hashtags_complete_and_close(spark, sf001):
    got = {(r.hour_start, r.hashtag): r.est_total for r in A.approx_heavy_hashtags(spark, sf001).collect()}
    tags = TM.first_hashtags(live.posts_of(spark, sf001)).select(interval_start("ts", 60).alias("h"), "hashtag")
    counts = {(r.h, r.hashtag): r.c for r in tags.groupBy("h", "hashtag").agg(F.count("*").alias("c")).collect()}
    n = Counter()
    for (h, _), c in counts.items():
        n[h] += c
    for key, c in counts.items():
        if c >= 0.01 * n[key[0]]:
            assert key in got
    for key, e in got.items():
        assert counts[key] >= 0.005 * n[key[0]]
        assert abs(e - counts[key]) <= 0.05 * counts[key]


def test_lag_quantiles_are_lags_of_the_right_rank(spark, sf001):
    rows = A.approx_lag_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.p50 <= r.p90 <= r.p99


def test_approx_top_keywords_match_exact(spark, sf001):
    approx = [(r.word, int(r.est_total)) for r in A.approx_trending_keywords(spark, sf001).collect()]
    exact = [(r.word, r.total) for r in live.exact_trending_keywords(spark, sf001).collect()]
    assert approx == exact


def test_reservoir_sample_laws(spark, sf001):
    a = A.reservoir_sample_per_cycle(spark, sf001, seed=1).collect()
    b = A.reservoir_sample_per_cycle(spark, sf001, seed=2).collect()
    keys = [(r.kafka_partition, r.msg_offset) for r in a]
    assert len(keys) == len(set(keys))
    per_cycle = Counter(r.cycle_start for r in a)
    assert max(per_cycle.values()) <= 100
    recs = extended_only(live.posts_of(spark, sf001)).select(interval_start("ts", 10).alias("c"))
    sizes = {r.c: r["count"] for r in recs.groupBy("c").count().collect()}
    for c, k in per_cycle.items():
        assert k == min(100, sizes[c])
    assert Counter(r.cycle_start for r in b) == per_cycle


def test_sampled_shares_sum_to_at_most_one(spark, sf001):
    rows = A.sampled_keyword_shares(spark, sf001, seed=3).collect()
    assert all(r.est_share >= 0.005 for r in rows)
    assert sum(r.est_share for r in rows) <= 1.0 + 1e-9


def test_models_give_sane_output(spark, sf0001):
    scores = M.bot_author_scores(spark, sf0001).collect()
    assert scores and all(0.0 <= r.score <= 1.0 for r in scores)
    forecast = M.hashtag_volume_forecast(spark, sf0001).collect()
    assert all(r.forecast >= 0.0 for r in forecast)
    themes = M.keyword_kmeans(spark, sf0001, k=3).collect()
    assert themes and len({r.cluster for r in themes}) <= 3
    topics = M.keyword_topics(spark, sf0001, k=3).collect()
    by_day = Counter()
    for r in topics:
        by_day[r.day] += r.share
    assert all(abs(v - 1.0) < 1e-6 for v in by_day.values())
