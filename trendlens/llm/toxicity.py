"""Toxicity by multiple-instance learning.

Only documents are labelled, but single sentences offend.  Each sentence gets a probability from its
words; a document is toxic if any sentence is (noisy-or).  Learning from the document labels through
that rule yields sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.languages import fold
from trendlens.llm.texts import LETTER_CODES, Words, mixed, pieces, text_bytes, words
from trendlens.sources.tables import read_table

PER_CLASS = 2_500  #: labelled documents of each class that are learned from, about
SLOTS = 1 << 20  #: weights; words share one if their hashes do
SEEN_IN, SEEN_SHARE = 3, 0.01  #: toxic documents that a word must occur in to be learned, at least and as a share
STEPS, RATE, SPARSITY = 200, 0.1, 1e-4
BIAS = -10.0
_SENTENCE_END = np.isin(np.arange(256), [10, 33, 46, 63])  # line feed ! . ?


class Bags(NamedTuple):
    """Words of many documents: weight slot, sentence and, for each sentence, the document."""

    slots: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray


def sentences(data: np.ndarray, found: Words) -> Bags:
    """Number the sentences of all texts; one ends with a word that holds ``.``, ``!``, ``?`` or a line break after it."""
    document = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
    ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])[found.starts]
    new = np.ones(len(found.starts), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (document[1:] != document[:-1])
    return Bags((found.hashes & np.uint64(SLOTS - 1)).astype(np.int32), np.cumsum(new) - 1, document[new])


def sentence_margins(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    return bias + np.bincount(bags.sentences, weights[bags.slots], len(bags.documents))


def varied(slots: list[np.ndarray]) -> list[int]:
    """Places of the word lists that are no near copies of earlier ones, by four min-hashes of word triples.

    The words that only copies of one document share would otherwise look like a class's own words.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, x in enumerate(slots):
        x = np.concatenate([[1], x, [1]]).astype(np.uint64)
        x = np.append(x, np.uint64(1)) if len(x) < 3 else x
        triples = x[:-2] * np.uint64(SLOTS) * np.uint64(SLOTS) + x[1:-1] * np.uint64(SLOTS) + x[2:]
        marks = {(k, int(mixed(triples + np.uint64(k << 60)).min())) for k in range(4)}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def fit(bags: Bags, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Word weights and bias that make the noisy-or of sentence probabilities match the document labels."""
    weights = np.zeros(SLOTS, np.float32)
    if not len(toxic) or toxic.all() or not toxic.any():
        return weights, BIAS if not toxic.any() else -BIAS
    pairs = np.unique(bags.documents[bags.sentences].astype(np.int64) * SLOTS + bags.slots)
    document, slot = pairs // SLOTS, pairs % SLOTS
    bad = np.bincount(slot, toxic[document], SLOTS)
    good = np.bincount(slot, minlength=SLOTS) - bad
    known = np.flatnonzero(bad >= max(SEEN_IN, SEEN_SHARE * toxic.sum()))
    odds = np.log((bad[known] + 0.1) / (toxic.sum() + 0.2)) - np.log((good[known] + 0.1) / ((~toxic).sum() + 0.2))
    column = np.full(SLOTS, -1, np.int64)
    column[known] = np.arange(len(known))
    use = column[bags.slots] >= 0
    bags = Bags(column[bags.slots[use]], bags.sentences[use], bags.documents)
    # a word starts at its log odds, which lifts a sentence over the bias only if it hardly occurs in clean documents
    w = np.where(odds > 2, -BIAS * np.minimum(odds / 5, 1.2), 0.0)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    bias, moments = BIAS, np.zeros((2, len(w) + 1))
    for step in range(1, STEPS + 1):
        z = sentence_margins(bags, w, bias)
        total = np.maximum(np.bincount(bags.documents, np.logaddexp(0, z), len(toxic)), 1e-9)  # -log(1 - p)
        slope = np.where(toxic, -1 / np.expm1(np.minimum(total, 50)), 1) * balance
        slope = slope[bags.documents] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(bags.slots, slope[bags.sentences], len(w)), slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        change = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-5)
        w -= change[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - RATE * SPARSITY, 0)
        bias = min(bias - change[-1], BIAS)
    weights[known] = w
    return weights, float(bias)


def learn(docs: DataFrame, labels: DataFrame, chosen: Column) -> tuple[np.ndarray, float]:
    """Fit on about :data:`PER_CLASS` ``chosen`` documents of each class, picked by a hash of their id.

    A document with several labels is toxic if one says so; null labels do not count.
    """
    marked = labels.where(chosen & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = marked.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    bad, good = (int(PER_CLASS / max(n, PER_CLASS) * (1 << 40)) for n in counts)
    order = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 40))
    toxic = {r.doc_id: r.toxic > 0 for r in marked.where(order < F.when(F.col("toxic") > 0, bad).otherwise(good)).collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in toxic], "doc_id bigint")  # about twice PER_CLASS at most

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            found = words(data, offsets, LETTER_CODES)
            own = sentences(data, found)
            slots, numbers = (pa.ListArray.from_arrays(pa.array(found.firsts, pa.int32()), pa.array(x, pa.int32())) for x in (own.slots, own.sentences))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), slots, numbers], ["doc_id", "slots", "sentences"])

    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").mapInArrow(bags, "doc_id bigint, slots array<int>, sentences array<int>").toArrow()
    rows = sorted(zip(rows["doc_id"].to_pylist(), rows["slots"].to_numpy(), rows["sentences"].to_numpy(), strict=True), key=lambda r: r[0])
    rows = [rows[i] for i in varied([r[1] for r in rows])]
    document = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    slots, numbers = (np.concatenate([np.zeros(0, int), *(r[k] for r in rows)]).astype(int) for k in (1, 2))
    new = np.ones(len(slots), bool)
    new[1:] = (numbers[1:] != numbers[:-1]) | (document[1:] != document[:-1])
    return fit(Bags(slots, np.cumsum(new) - 1, document[new]), np.array([toxic[r[0]] for r in rows], bool))


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score, offending`` for each row: the probability that the text is toxic, and its offending sentences.

    A sentence offends if its own probability is at least 0.5.  A text without words, null included, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            found = words(data, offsets, LETTER_CODES)
            bags = sentences(data, found)
            z = sentence_margins(bags, weights, bias)
            total = np.bincount(bags.documents, np.logaddexp(0, z), piece.num_rows)
            firsts = np.flatnonzero(np.diff(bags.sentences, prepend=-1))
            lasts = np.append(firsts[1:], len(found.starts)) - 1
            offending: list[list[str]] = [[] for _ in range(piece.num_rows)]
            for i in np.flatnonzero(z >= 0).tolist():
                sentence = data[found.starts[firsts[i]] : found.ends[lasts[i]]].tobytes()
                offending[bags.documents[i]].append(sentence.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(-np.expm1(-total)), pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, offending array<string>")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; fold 0 is held out from learning."""
    prepare_session(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs, read_table(spark, tables_dir, "labels"), fold(F.col("doc_id")) != 0)
    return score(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
