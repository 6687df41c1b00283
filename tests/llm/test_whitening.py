"""Whitening against numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from trendlens.llm import whitening

SCHEMA = "vec_id bigint, vector array<bigint>, index string, centred string"


def test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(0, 50, (2500, 10)) * np.arange(1, 11)).astype(np.int64) + 100_000
    x[1000:1500] = x[0]
    x[:, 3] = 7  # never varies
    docs = spark.createDataFrame([*((i, v, "clash", "clash") for i, v in enumerate(x.tolist())), (5, None, "", "")], SCHEMA)
    found = whitening.whiten(docs.repartition(5), 4).toPandas().sort_values("vec_id")
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    exact = [sum((len(x) * a - s) ** 2 for a, s in zip(r, x.sum(axis=0).tolist())) for r in x.tolist()]
    assert len(found) == 4 * len(x) and set(found.n) == {len(x)} and found.identity_error.max() < 1e-9
    for c in range(4):
        own = found[found.component == c + 1]
        assert list(map(int, own.deviation)) == exact
        assert np.allclose(own.explained, values[-1 - c] / values.sum(), rtol=1e-9)
        expected = centred @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0]), expected * np.sign(expected[0]), atol=1e-7)


@pytest.mark.parametrize("vectors", [[], [[5, 6]], [[5, 6]] * 3, [[]]])
def test_rows_without_variance_give_nothing(spark, vectors):
    docs = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whiten(docs).count() == 0


def test_shorter_vectors_end_in_zeros(spark):
    rows = [(0, [4], "", ""), (1, [4, 2], "", ""), (1, [0, 2], "", "")]  # two rows share an id
    full = [(i, [*v, 0][:2], "", "") for i, v, *_ in rows]
    short, padded = (sorted(map(tuple, whitening.whiten(spark.createDataFrame(r, SCHEMA)).collect())) for r in (rows, full))
    assert short == padded and len(short) == 6
