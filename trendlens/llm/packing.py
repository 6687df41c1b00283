"""Hierarchical packing of documents into training sequences of several context sizes."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trendlens.config import prepare_session
from trendlens.llm.texts import pieces, text_bytes
from trendlens.llm.tokens import encoder, tokenizer_path
from trendlens.sources.tables import read_table

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 16384
PACKED_COLUMNS = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context int, step_id bigint"
)


class Piece(NamedTuple):
    """Some consecutive ids of one document; pieces sort by length."""

    length: int
    doc: int
    start: int


def fill(waiting: list[Piece], context: int) -> list[Piece]:
    """Take the pieces of one sequence of exactly ``context`` ids out of ``waiting``, which is sorted.

    The longest piece that fits opens the sequence and the longest that fits the gap follows, again
    and again.  A gap that none fits gets the beginning of the shortest piece left.
    """
    taken, gap = [], context
    while gap:
        at = bisect_right(waiting, gap, key=lambda p: p.length) - 1
        if at >= 0:
            piece = waiting.pop(at)
        else:
            whole = waiting.pop(0)
            piece = Piece(gap, whole.doc, whole.start)
            insort(waiting, Piece(whole.length - gap, whole.doc, whole.start + gap))
        taken.append(piece)
        gap -= piece.length
    return taken


def pack(waiting: list[Piece], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Sequences ``(context, pieces)`` without padding; fewer ids than the smallest context stay in ``waiting``.

    A document goes to the smallest context that holds it, and one longer than the largest is cut.
    Tiers are packed from the largest down; each fills its gaps from the shorter ones.
    """
    waiting.sort()
    total = sum(p.length for p in waiting)
    for context, below in zip(contexts, (*contexts[1:], 0), strict=True):
        while total >= context and waiting[-1].length > below:
            total -= context
            if waiting[-1].length >= context:
                piece = waiting.pop()
                if piece.length > context:
                    insort(waiting, Piece(piece.length - context, piece.doc, piece.start + context))
                yield context, [piece._replace(length=context)]
            else:
                yield context, fill(waiting, context)


def balanced_steps(sequences: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step number for each sequence.

    The sequences of a step have one context size and about ``step_tokens`` ids.  Attention costs the
    square of a piece's length, so sequences are dealt to and fro over the steps in order of that cost.
    """
    steps, used = [0] * len(sequences), 0
    for context in sorted({c for c, _ in sequences}):
        own = [i for i, (c, _) in enumerate(sequences) if c == context]
        own.sort(key=lambda i: -sum(p.length**2 for p in sequences[i][1]))
        many = -(-len(own) * context // step_tokens)
        for rank, i in enumerate(own):
            lap, place = divmod(rank, many)
            steps[i] = used + (many - 1 - place if lap % 2 else place)
        used += many
    return steps


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Pack the ids of all texts into sequences; one row for each piece of a document.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document, ``ids_crc32`` of its
    ids as little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` of its
    place, the sequence's ``context`` size and its balanced ``step_id``.

    Every text is followed by ``end_id``, so null and empty texts have one id.  Rows that share a
    ``doc_id`` are packed one by one.  Each task packs the documents it reads, without a shuffle;
    only its last sequence, of fewer ids than the smallest context, needs padding.
    """
    file = tokenizer_path(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequence = step = 0
        waiting: list[Piece] = []
        texts: dict[int, tuple[int | None, np.ndarray]] = {}
        seen = 0

        def rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequence, step
            steps, out = balanced_steps(sequences), []
            for (context, content), group in zip(sequences, steps, strict=True):
                offset = 0
                for length, doc, start in content:
                    doc_id, ids = texts[doc]
                    out.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), base + sequence, offset, context, base + step + group))
                    offset += length
                sequence += 1
            step += max(steps, default=-1) + 1
            columns = zip(*out, strict=True) if out else [()] * 9
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            names = [x.split()[0] for x in PACKED_COLUMNS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for piece in pieces(batches):
            ids, firsts = encoder(file).encode(*text_bytes(piece.column("text")), end_id)
            ids = ids.astype("<u4")
            for doc_id, a, b in zip(piece.column("doc_id").to_pylist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                texts[seen] = doc_id, ids[a:b]
                waiting.append(Piece(b - a, seen, 0))
                seen += 1
            yield rows(list(pack(waiting, contexts)))
            texts = {p.doc: (texts[p.doc][0], texts[p.doc][1].copy()) for p in waiting}
        if waiting:
            yield rows([(contexts[0], waiting)])
        encoder.cache_clear()  # the worker goes on to other tasks, which need the room

    return docs.select("doc_id", "text").mapInArrow(run, PACKED_COLUMNS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048, 1024, 512 and 256 ids."""
    prepare_session(spark)
    return pack_documents(read_table(spark, tables_dir, "documents"))
