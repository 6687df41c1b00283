"""Hard negatives against a search through all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import hard_negatives as H

SCHEMA = "vec_id bigint, label int, vector array<bigint>, angles string, copy string"


def brute_force(rows, anchors, positives=5, negatives=3):
    found = set()
    for a, label, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), b, other) for b, other, y in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            found |= {(a, positive, i + 1, b, -p, -s) for i, (s, b, _) in enumerate(fits)}
    return found


def clustered(n, seed, scale=60):
    """Vectors around a few centres, a third of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, scale, (6, 12))
    vectors = np.floor(centres[rng.integers(0, 6, n)] + rng.normal(0, scale / 4, (n, 12))).astype(int)
    vectors[rng.random(n) < 0.33] = vectors[0]
    vectors[5] = 0
    return [(int(i), int(rng.integers(0, 3)), vectors[i].tolist()) for i in rng.permutation(n)]


@pytest.mark.parametrize("together", [1 << 15, 20])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(H, "ANCHORS_TOGETHER", together)
    monkeypatch.setattr(H, "ROWS_TOGETHER", 8 * together)
    rows = clustered(700, 3)
    odd = [(None, 1, [1] * 12), (9001, None, [1] * 12), (9002, 1, None), rows[7]]  # and a repeated row
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd], SCHEMA).repartition(3)
    found = H.hard_negatives(docs, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_rows_and_none(spark):
    one = spark.createDataFrame([(0, 1, [3], "", ""), (1, 1, [4, 2], "", ""), (2, 2, [2, 9], "", "")], SCHEMA)
    assert [tuple(r) for r in H.hard_negatives(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 12, 6)]
    assert H.hard_negatives(one.limit(0), F.lit(True)).count() == 0


def test_bounds_hold():
    vectors = np.array([v for *_, v in clustered(400, 5)], float)
    angles, lengths = H.angles_to(vectors, vectors[:7])
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    excluded = 0
    for block in np.array_split(order, 40):
        least, greatest = H.score_bounds(angles, lengths, angles[block], lengths[block])
        scores = vectors @ vectors[block].T
        assert (scores >= least[:, None]).all() and (scores <= greatest[:, None]).all()
        excluded += (greatest < 0.5 * lengths * lengths.mean()).sum()
    assert excluded > 0
