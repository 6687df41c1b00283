"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

Texts are compared without white space and without regard to the case of A-Z.  A passage of n bytes that
occurs with at most e edits shares at least ``n - q + 1 - q * e`` q-grams with the text, all on
diagonals at most e apart.  Counting shared q-grams in overlapping bands of diagonals leaves few regions to align.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trendlens.config import prepare_session
from trendlens.llm.texts import IS_SPACE, LOWER, mixed, pieces, text_bytes
from trendlens.sources.tables import read_table

Q = 8  #: bytes of a q-gram, which fill a 64-bit number
EDITS = 0.1  #: edits allowed for each byte of a passage
BLOCK_BYTES = 4 << 20  #: benchmark text that is compared at a time
_FILTER = 1 << 22
LEAK_COLUMNS = "doc_id bigint, item_id bigint, start int, length int, edits int"


class Passages(NamedTuple):
    """A block of benchmark passages and the index of their q-grams."""

    ids: list[int | None]
    texts: list[np.ndarray]
    budgets: np.ndarray  #: edits allowed
    needed: np.ndarray  #: q-grams that must be shared
    grams: np.ndarray  #: sorted q-grams
    items: np.ndarray  #: passage of each q-gram
    places: np.ndarray
    some: np.ndarray  #: quick test whether a q-gram may be among them


def q_grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each place as one number."""
    code, width = data.astype(np.uint64), 1
    while width < Q:
        code, width = code[:-width] | (code[width:] << np.uint64(8 * width)), 2 * width
    return code


def solid(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that are no white space, A-Z in lower case, and where they stand."""
    at = np.flatnonzero(~IS_SPACE[data])
    return LOWER[data[at]], at


def index_passages(rows: list[tuple[int | None, str]]) -> Passages:
    """Index passages; those of fewer than eight bytes cannot be found and are left out."""
    found = [(i, solid(text_bytes(pa.array([t], pa.string()))[0])[0]) for i, t in rows]
    found = [(i, t) for i, t in found if len(t) >= Q]
    sizes = np.array([len(t) for _, t in found], int)
    budgets = np.minimum((EDITS * sizes).astype(int), (sizes - Q) // Q)
    grams = np.concatenate([np.zeros(0, np.uint64), *(q_grams(t) for _, t in found)])
    items = np.repeat(np.arange(len(found)), sizes - Q + 1)
    places = np.concatenate([np.zeros(0, int), *(np.arange(n - Q + 1) for n in sizes)]).astype(int)
    order = np.argsort(grams, kind="stable")
    some = np.zeros(_FILTER, bool)
    some[mixed(grams) & np.uint64(_FILTER - 1)] = True
    return Passages([i for i, _ in found], [t for _, t in found], budgets, sizes - Q + 1 - Q * budgets, grams[order], items[order], places[order], some)


def regions(data: np.ndarray, text: np.ndarray, known: Passages) -> np.ndarray:
    """``(item, lowest diagonal)`` of each band that shares enough q-grams within one text.

    Bands are two budgets wide and begin one budget apart, so one of them holds any diagonals a budget apart.
    """
    grams = q_grams(data)
    at = np.flatnonzero(known.some[mixed(grams) & np.uint64(_FILTER - 1)] & (text[: len(grams)] == text[Q - 1 :]))
    first, last = np.searchsorted(known.grams, grams[at]), np.searchsorted(known.grams, grams[at], side="right")
    many = last - first
    entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    at, item = np.repeat(at, many), known.items[entry]
    step = known.budgets[item] + 1
    band = (at - known.places[entry]) // step
    keys = np.concatenate([np.column_stack([text[at], item, band - shift, known.places[entry]]) for shift in (0, 1)])
    keys = keys[np.lexsort(keys.T[::-1])]
    new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]  # a passage's q-gram counts once
    keys = keys[new][:, :3]
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)])
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    keys = keys[counts >= known.needed[keys[:, 1]]]
    return np.column_stack([keys[:, 0], keys[:, 1], keys[:, 2] * (known.budgets[keys[:, 1]] + 1)])


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the passage's best place in ``text`` on the diagonals from ``low`` to ``high``."""
    far = 1 << 20
    diagonals = np.arange(low, high + 1)
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    start = diagonals.copy()
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text, np.zeros(max(0, high + len(passage) - len(text)), np.uint8)])
    base = low + max(0, -low)
    for i, byte in enumerate(passage):
        ahead = padded[base + i : base + i + len(cost)]
        change = cost + (ahead != byte) + np.where((diagonals + i < 0) | (diagonals + i >= len(text)), far, 0)
        skip = np.append(cost[1:] + 1, far)  # a byte of the passage is missing in the text
        origin = np.where(skip < change, np.append(start[1:], 0), start)
        cost = np.minimum(change, skip)
        best = np.minimum.accumulate((cost - diagonals) * (1 << 20) + np.arange(len(cost)))  # the text has more bytes
        came = best & ((1 << 20) - 1)
        cost, start = cost[came] + diagonals - diagonals[came], origin[came]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), int(diagonals[end] + len(passage))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, length, edits`` for each place where a text holds a passage of ``benchmark`` (``item_id, text``).

    ``start`` and ``length`` count characters.  A passage may differ by one edit in ten bytes, shorter ones by fewer.  Of
    overlapping places of one passage the closest is returned.  Null and empty texts and passages match nothing; repeated
    rows are answered one by one.  The benchmark may be of any size: it is read in blocks, and each is compared with all documents.
    """
    spark = docs.sparkSession

    def against(rows: list[tuple[int | None, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(index_passages(rows))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for piece in pieces(batches):
                raw, offsets = text_bytes(piece.column("text"))
                data, at = solid(raw)
                firsts = np.searchsorted(at, offsets)
                text = np.repeat(np.arange(piece.num_rows), np.diff(firsts))
                found = []
                for row, item, low in regions(data, text, known).tolist() if len(data) >= Q else []:
                    passage, budget = known.texts[item], int(known.budgets[item])
                    first, last = max(int(firsts[row]), low - budget), min(int(firsts[row + 1]), low + 3 * budget + 2 + len(passage))
                    start = data[first:last].tobytes().find(passage.tobytes())  # most leaks are verbatim and need no alignment
                    edits, end = 0, start + len(passage)
                    if start < 0:
                        edits, start, end = align(passage, data[first:last], low - budget - first, low + 3 * budget + 1 - first)
                    if edits <= budget and end > start:
                        found.append((row, item, edits, first + start, first + end))
                out, taken = [], {}
                for row, item, edits, start, end in sorted(found):
                    spans = taken.setdefault((row, item), [])
                    if all(end <= a or start >= b for a, b in spans):
                        spans.append((start, end))
                        begin, stop = int(at[start]), int(at[end - 1]) + 1
                        before, inside = (len(raw[a:b].tobytes().decode("utf-8", "ignore")) for a, b in ((offsets[row], begin), (begin, stop)))
                        out.append((piece.column("doc_id")[row].as_py(), known.ids[item], before, inside, edits))
                columns = zip(*out, strict=True) if out else [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in LEAK_COLUMNS.split(", ")])

        return docs.select("doc_id", "text").mapInArrow(run, LEAK_COLUMNS)

    found, block, size = spark.createDataFrame([], LEAK_COLUMNS), [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size > BLOCK_BYTES:
            found, block, size = found.union(against(block)), [], 0
    return found.union(against(block)) if block else found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in any document."""
    prepare_session(spark)
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
