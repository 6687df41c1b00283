"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trendlens.llm import components, fingerprints, id_blocks, languages, leaks, near_copies, packing, sharding, toxicity
from trendlens.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, start string, node string"
WORDS = [a + b + c for a in ("ba", "ko", "ti") for b in ("ru", "se", "mo", "li") for c in ("n", "k", "sta", "vo", "pe")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", ".", "!\n")) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = [prose(i, 40 + 37 * i % 400) for i in range(40)]
    passage = prose(999, 70)
    near = base[3].split(" ")
    near[20] = "changed"
    texts = [*base, base[3], base[3].upper(), " ".join(near), base[7] + " " + passage, passage + " " + base[8], passage, None, "", " \n", "x", "two words", prose(77, 9000), "é ü ß <|endoftext|>", "123 !?"]
    found = [(i * 3, t, "aa", "clash", "clash") for i, t in enumerate(texts)]
    return [*found, found[5]]  # one row twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 50_000, 2**32):
            x = rng.integers(0, top, n, dtype=np.uint32)
            x[::50] = 2**32 - 1
            data = id_blocks.pack_ids(x)
            assert (id_blocks.unpack_ids(data) == x).all()
            assert (id_blocks.unpack_ids(data, n // 3, n // 2) == x[n // 3 : n // 2]).all()


def test_id_files(spark, docs, empty, rows, ids, tmp_path):
    id_blocks.write_id_files(docs, f"{tmp_path}/ids")
    found = sorted(id_blocks.read_id_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    at = 0
    for row, doc_id in zip(found, sorted(r[0] for r in rows), strict=True):
        own = [*ids[doc_id], 0]
        assert tuple(row) == (doc_id, at, len(own), crc(own))
        at += len(own)
    id_blocks.write_id_files(empty, f"{tmp_path}/none")
    assert id_blocks.read_id_files(spark, f"{tmp_path}/none").count() == 0


def test_packing(docs, empty, ids):
    found = packing.pack_documents(docs.dropDuplicates(["doc_id"])).toPandas()
    for doc_id, own in found.sort_values("start").groupby("doc_id"):
        whole, at = [*ids[doc_id], 1], 0
        for p in own.itertuples():
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, crc(whole[at : at + p.length]), len(whole))
            at += p.length
        assert at == len(whole)
    assert set(found.doc_id) == set(ids)
    sequences = found.sort_values("offset").groupby("sequence_id")
    assert all(list(s.offset) == list(s.length.cumsum() - s.length) for _, s in sequences)
    partial = [n for n in sequences.length.sum() if n & (n - 1)]
    assert len(partial) <= 3 and found.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_shards(docs, empty, rows):
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows) and (found.groupby("text_crc32").shard.nunique().drop(crc_of(prose(77, 9000)), errors="ignore") == 1).all()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))
    assert sharding.shard_documents(empty).count() == 0


def crc_of(text):
    return zlib.crc32(text.encode())


def test_differencing_is_tight():
    sizes = np.random.default_rng(2).integers(1, 1000, 500)
    sums, final = sharding.difference(np.column_stack([sizes, np.zeros((500, 3))]))
    assert sorted(np.bincount(final[:, 0], sizes)) == sorted(sums) and sums.max() - sums.min() <= 2


def test_fingerprints(docs, empty, rows):
    found = {(r.doc_id, r.n_chars): r for r in fingerprints.edited_fingerprints(docs).collect()}
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: r[0])
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        if [i for i, _ in ordered].count(doc_id) == 1:
            n = len(text) // 4
            edited = text[: len(text) - n] + following[:n]
            assert found[doc_id, len(text)].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[9, len(rows[3][1])].fingerprint == found[120, len(rows[3][1])].fingerprint
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_near_copies(docs, empty, rows):
    found = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.near_copies(empty).count() == 0


def test_large_group_of_near_copies(spark):
    """Long index lists are answered through pivots and must lose no link."""
    base = prose(5, 120).split(" ")
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(60)] + [prose(i + 500, 100) for i in range(20)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 60 else i for i in range(80)}


@pytest.mark.parametrize("copies", [8, 16])
def test_near_copies_in_divided_lists(spark, monkeypatch, copies):
    """Sets meet although the lists of their shingles are dealt to several tasks."""
    monkeypatch.setattr(near_copies, "LIST_SPLIT", 2)
    texts = [f"{' '.join(prose(i + 600, 13).split())} new{j}" for i in range(20) for j in range(copies)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % copies for i in range(20 * copies)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a bigint, b bigint")
    assert {tuple(r) for r in components.components(links).collect()} == {(i, 0) for i in range(101)} | {(200, 200), (201, 200)}


def test_leaks(spark, docs, empty):
    hidden = prose(999, 70)[50:250]
    edited = hidden[:60] + "##" + hidden[62:]
    items = spark.createDataFrame([(1, edited), (2, None), (3, ""), (4, prose(4321, 40))], "item_id bigint, text string")
    found = leaks.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(129, 1), (132, 1), (135, 1)} and all(1 <= r.edits <= 2 for r in found)
    assert leaks.find_leaks(empty, items).count() == leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_languages(spark, empty):
    sounds = {"aa": ("ta", "ko", "mi"), "bb": ("sch", "ung", "er"), "cc": ("ção", "nh", "lh")}
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(sounds[x]) + rng.choice(("", " ")) for _ in range(60)), x) for i in range(150) for x in [sorted(sounds)[i % 3]]]
    texts = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None), (None, "ta ko mi", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in languages.predict(texts, languages.learn(texts, languages.fold(texts.doc_id) != 0)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[None].lang_pred == "aa"
    assert {r.lang_pred for r in languages.predict(texts, languages.learn(empty, languages.fold(empty.doc_id) != 0)).collect()} == {"und"}


def test_toxicity(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = prose(i, 60).split(" ")
        if i % 4 == 0:  # made-up insults
            text[rng.randrange(60)] = rng.choice(("grobnik", "Flotzer!"))
        rows.append((i, " ".join(text), i % 4 == 0))
    texts = spark.createDataFrame([*(r[:2] for r in rows), (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(900, None), (None, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score(texts, toxicity.learn(texts, labels, languages.fold(labels.doc_id) != 0)).collect()}
    held_out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum((found[i].score >= 0.5) == bad for i, _, bad in held_out) >= 0.95 * len(held_out)
    assert "grobnik" in " ".join(found[next(i for i, t, bad in rows if "grobnik" in t)].offending)
    assert found[900].score < 0.5 and found[901].score < 0.5
    assert toxicity.score(empty, toxicity.learn(empty, labels, languages.fold(labels.doc_id) != 0)).count() == 0


def test_pipeline_hands_out_small_batches(spark, sf001):
    """A Python worker of a corpus stage holds a few megabytes of text at a time, not thousands of long rows."""
    texts = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 1000) as text")
    default = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    try:
        corpus_pipeline.pack(spark, texts, sf001)
        found = [r.size for r in texts.mapInArrow(sizes, "size bigint").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", default)
    assert sum(found) > 14_000_000 and max(found) < 5_000_000
