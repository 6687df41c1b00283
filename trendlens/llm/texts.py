"""Array helpers for the texts of one Arrow batch: bytes, words and word shingles.

The functions work on all texts of a batch at once: ``data`` holds their UTF-8
bytes end to end, and text ``i`` lies between ``offsets[i]`` and ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.config import run_dir

SHINGLE = 5
_U64 = np.uint64
_RANDOM = np.random.default_rng(20240607)
#: One random odd number for each byte value; words hash case-insensitively for A-Z and skip white space.
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_CODES = np.where(IS_SPACE, _U64(0), BYTE_CODES[LOWER])
LETTER_CODES = np.where(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]), WORD_CODES, _U64(0))
_BASE = _U64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * _U64(2) + _U64(1)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, places, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of ``text``; a longer text stands alone.

    After the last one, memory that Arrow keeps for later goes back to the system: a worker outlives its tasks.
    """
    for batch in batches:
        if batch.num_rows:
            _, offsets = text_bytes(batch.column("text"))
            cuts = np.flatnonzero(np.diff(offsets[1:] // limit)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    values = (values ^ (values >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each run of bytes from one start to the next; bytes whose code is 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    return mixed(np.add.reduceat(codes[data[starts[0] :]] * powers[place], starts - starts[0]))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(values, where, which)``: sorted distinct values, a place of each, and for every place the value there."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], order[new], which


class Words(NamedTuple):
    """The words of a batch: hash, first byte, byte after the last, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  #: words of text i are firsts[i] : firsts[i + 1]


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = WORD_CODES) -> Words:
    """Runs of bytes other than space and tab to carriage return, A-Z in lower case.

    With :data:`LETTER_CODES` only letters count for the hash, so punctuation after a word does not matter.
    """
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(run_hashes(data, starts, codes), starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)``: every five consecutive words of a text, or all its words if it has fewer.

    Shingle ``j`` of text ``i`` begins at the text's word ``j`` and is ``hashes[firsts[i] + j]``.
    """
    counts = np.diff(found.firsts)
    n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(n)])
    begin = np.repeat(found.firsts[:-1] - firsts[:-1], n) + np.arange(firsts[-1])
    size = np.repeat(np.minimum(counts, SHINGLE), n)
    padded = np.concatenate([found.hashes, np.zeros(SHINGLE, np.uint64)])
    total = size.astype(np.uint64)
    for k in range(SHINGLE):
        total += np.where(size > k, padded[begin + k], _U64(0)) * _PLACES[k]
    return mixed(total), firsts
