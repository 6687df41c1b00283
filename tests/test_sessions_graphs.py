"""Sessions, connected components and PageRank against brute-force versions."""

import datetime as dt
import random

import numpy as np
import pytest

from builders import at, posts
from trendlens.operators import graphs as G
from trendlens.operators.sessions import sessions


def _brute_sessions(rows, gap=dt.timedelta(minutes=10)):
    out = []
    by_author = {}
    for a, t in rows:
        by_author.setdefault(a, []).append(t)
    for a, ts in by_author.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((a, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((a, start, prev, n))
    return sorted(out)


def test_sessions_edges(spark):
    rows = [
        ("a", at(13, 0)), ("a", at(13, 10)), ("a", at(13, 20, 0, 1)), ("a", at(13, 20, 0, 1)),
        ("b", at(13, 9, 59)), ("b", at(13, 10, 1)), ("b", at(13, 30)),
    ]
    df = posts(spark, [{"screen_name": a, "ts": t} for a, t in rows] + [{"screen_name": None, "ts": at(13, 0)}])
    got = sorted(tuple(r) for r in sessions(df).collect())
    assert got == _brute_sessions(rows)
    assert ("a", at(13, 0), at(13, 10), 2) in got


def test_sessions_random(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), at(0, 0) + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))) for _ in range(300)]
    df = posts(spark, [{"screen_name": a, "ts": t} for a, t in rows])
    assert sorted(tuple(r) for r in sessions(df).collect()) == _brute_sessions(rows)


HUB = [("hub", f"leaf{i}", 1.0 + i % 7) for i in range(150)] + [(f"leaf{i}", f"leaf{i + 1}", 1.0) for i in range(0, 149, 3)]


@pytest.mark.parametrize("symmetric", [False, True])
@pytest.mark.parametrize("edges", [[("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "d", 5.0), ("e", "f", 1.0)], HUB])
def test_pagerank_matches_power_iteration(spark, edges, symmetric):
    df = spark.createDataFrame(edges, "tag_a STRING, tag_b STRING, posts DOUBLE")
    got = dict(map(tuple, G.pagerank(G.undirected(df, weight="posts"), symmetric=symmetric).collect()))
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(names), 1 / len(names))
    for _ in range(500):
        r = 0.15 / len(names) + 0.85 * p.T @ r
    for n in names:
        assert abs(got[n] - r[idx[n]]) / r[idx[n]] < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6
