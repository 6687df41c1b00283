"""Language identification with string kernels.

Two texts are alike by the n-grams of one to four bytes that occur in both, whatever their number
(a blended-spectrum presence kernel).  Landmark texts stand for all others (Nystroem's method), and
kernel ridge regression learns one score for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.texts import mixed, pieces, text_bytes
from trendlens.sources.tables import read_table

ORDERS = (1, 2, 3, 4)
PER_LANGUAGE = 300  #: texts of each language that are learned from, at most
LANDMARKS = 24  #: of these, for each language
LANGUAGES = 1_000  #: languages learned at most
SNIPPET = 2_000  #: characters of a text that is learned from
RIDGE = 1e-2
_SLOTS = 1 << 18
UNKNOWN = "und"


class Model(NamedTuple):
    """A fitted classifier; its size does not depend on the corpus."""

    languages: list[str]
    grams: np.ndarray  #: hashed n-gram -> column, 0 for those of no landmark
    landmarks: np.ndarray  #: n-gram presence of each landmark, of length 1
    weights: np.ndarray  #: kernel values -> one score for each language


def gram_slots(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order the hashed n-gram that begins at each byte; letters are compared in lower case."""
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        code = code[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :] + np.uint64(1)
        if n in ORDERS:
            yield n, (mixed(code) & np.uint64(_SLOTS - 1)).astype(np.int32)


def presence(texts: list[str], columns: np.ndarray, count: int) -> np.ndarray:
    """One row for each text with equal values for the n-grams it has, of length 1."""
    data, offsets = text_bytes(pa.array([f" {t.lower()} " for t in texts], pa.large_string()))
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * count, np.diff(offsets))
    found = np.zeros(len(texts) * count, np.float32)
    for n, slots in gram_slots(data):
        inside = row[: len(slots)] == row[n - 1 :]
        found[row[: len(slots)][inside] + columns[slots[inside]]] = 1
    found = found.reshape(len(texts), count)
    found[:, 0] = 0
    return found / np.maximum(np.sqrt(found.sum(axis=1, keepdims=True)), 1)


def fit(texts: list[str], langs: list[str]) -> Model:
    """Kernel ridge regression, one language against the rest, on the landmarks' kernel values."""
    languages = sorted(set(langs))
    which = np.array([languages.index(x) for x in langs], int)
    chosen = [i for k in range(len(languages)) for i in np.flatnonzero(which == k)[:LANDMARKS]]
    data, _ = text_bytes(pa.array([f" {texts[i].lower()} " for i in chosen], pa.large_string()))
    slots = np.unique(np.concatenate([s for _, s in gram_slots(data)])) if chosen else np.zeros(0, int)
    columns = np.zeros(_SLOTS, np.int32)
    columns[slots] = np.arange(1, len(slots) + 1)
    seen = presence(texts, columns, len(slots) + 1)
    landmarks = seen[chosen]
    inner, outer = (landmarks @ landmarks.T).astype(float), (seen @ landmarks.T).astype(float)
    share = np.bincount(which, minlength=len(languages))[which] if len(which) else which
    weighted = outer / np.maximum(share, 1)[:, None]
    target = np.eye(len(languages))[which] * 2 - 1
    weights = np.linalg.lstsq(outer.T @ weighted + RIDGE * inner + 1e-6 * np.eye(len(inner)), weighted.T @ target, rcond=None)[0]
    return Model(languages, columns, landmarks.T.copy(), weights.astype(np.float32))


def learn(docs: DataFrame, chosen: Column) -> Model:
    """Fit on at most :data:`PER_LANGUAGE` of the ``chosen`` rows of each language, picked by a hash of their id."""
    kept = docs.where(chosen & F.col("lang").isNotNull())
    counts = kept.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()
    order = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 40))
    near = F.lit(False)
    for lang, n in counts:  # about three times what is needed, so that enough is left without texts that lack letters
        near |= (F.col("lang") == lang) & (order < int(min(1, 3 * PER_LANGUAGE / n) * (1 << 40)))
    rows = kept.where(near & F.col("text").rlike(r"\p{L}")).select(order.alias("rank"), F.substring("text", 1, SNIPPET), "lang").collect()
    taken: dict[str, list[str]] = {}
    for _, text, lang in sorted(rows):
        if len(taken.setdefault(lang, [])) < PER_LANGUAGE:
            taken[lang].append(text)
    return fit([t for texts in taken.values() for t in texts], [lang for lang, texts in taken.items() for _ in texts])


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The best language of each text and the share of its score among all; ``und`` and 0 for texts without a letter."""
    texts = [t or "" for t in texts]
    languages, columns, landmarks, weights = model
    if not languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    margins = presence(texts, columns, len(landmarks)) @ landmarks @ weights
    odds = np.exp(6 * (margins - margins.max(axis=1, keepdims=True)))
    named = np.array([any(map(str.isalpha, t)) for t in texts], bool)
    names = [languages[i] if ok else UNKNOWN for i, ok in zip(margins.argmax(axis=1), named, strict=True)]
    return names, np.where(named, odds.max(axis=1) / odds.sum(axis=1), 0)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, 1 << 20):
        yield from (piece.slice(at, 128) for at in range(0, piece.num_rows, 128))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, as :func:`classify` has them; all are ``und`` if nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            names, score = classify(part.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: Model, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in a learned language with at least ``min_score``.

    Only the texts go through Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        parts = _parts([pa.RecordBatch.from_arrays([texts], ["text"])])
        scores = [classify(part.column("text").to_pylist(), shared.value)[1] for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *scores]) >= min_score)

    return docs.where(F.arrow_udf(known, "boolean")(F.col("text")))


def fold(doc_id: Column) -> Column:
    """The document's fold from 0 to 4, by the checksum of its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; fold 0 is held out from learning."""
    prepare_session(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs, learn(docs, fold(F.col("doc_id")) != 0))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")
