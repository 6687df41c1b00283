"""Large families of near copies against a comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest

from trendlens.llm import near_copies

WORDS = [f"w{i}" for i in range(400)]


def edited(rng, words, kinds, most):
    words = list(words)
    for _ in range(rng.randrange(most + 1)):
        at, kind = rng.randrange(len(words)), rng.choice(kinds)
        words[at : at + (kind != "add")] = [] if kind == "drop" else [rng.choice(WORDS)]
    return words


def components(texts):
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                one, two = sorted((find(i), find(j)))
                root[two] = one
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("kinds,most", [(["change"], 4), (["change", "drop", "add"], 5), (["drop"], 9), (["drop", "drop", "change"], 6)])
def test_families_equal_a_comparison_of_all_pairs(spark, kinds, most):
    rng = random.Random(most)
    base = rng.choices(WORDS, k=90)
    texts = [edited(rng, base, kinds, most) for _ in range(350)]
    extra = rng.choices(WORDS, k=25)  # a family within the family
    texts += [edited(rng, [*base, *extra], kinds, most) for _ in range(120)]
    texts += [base[:cut] for cut in range(60, 90)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs.repartition(4)).collect()}
    expected = components(texts)
    assert len(set(expected)) > 5
    assert [found[i] for i in range(len(texts))] == expected


def test_only_shared_shingles_are_frequent_among_many(spark):
    line = " ".join(f"common{i}" for i in range(14))  # ten shingles
    texts = [" ".join([*(f"t{i}w{j}" for j in range(4000)), line if i < 20 else ""]) for i in range(300)]
    found = near_copies.shingle_frequencies(spark.createDataFrame([(x,) for x in texts], "text string").repartition(4))
    assert np.bincount(found).tolist() == [near_copies.COUNTERS - 10, 0, 0, 0, 0, 10]
