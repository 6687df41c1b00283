"""Document fingerprints from content-defined chunks, and how much of one text another holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.texts import BYTE_CODES, pieces, run_hashes, text_bytes
from trendlens.sources.tables import read_table

SHORTEST, NORMAL, LONGEST = 32, 64, 256  #: bytes of a chunk
HARD, EASY = 26, 28  #: shifts of the 32-bit gear hash: 1 byte in 64 ends a chunk up to the normal size, 1 in 16 beyond
_GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)
EDITED_COLUMNS = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

Chunks = dict[int, int]  #: digest -> bytes, of the distinct chunks of a text


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash ``h = 2 * h + gear[byte]`` in 32 bits, which covers the last 32 bytes."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        older = h[:-span] << np.uint32(span)
        h = h.copy()
        h[span:] += older
    return h


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin; all texts advance by one chunk at a time.

    No cut lies within the first 32 bytes of a chunk, so cuts depend on nothing before the text.
    """
    h = gear_hashes(data)
    far = np.iinfo(np.int64).max
    hard, easy = (np.append(np.flatnonzero(h >> np.uint32(shift) == 0) + 1, far) for shift in (HARD, EASY))
    ends, at, found = offsets[1:], offsets[:-1], []
    while len(at := at[(open_ := at < ends)]):
        ends = ends[open_]
        found.append(at)
        first = hard[np.searchsorted(hard, at + SHORTEST)]
        later = np.minimum(easy[np.searchsorted(easy, at + NORMAL)], at + LONGEST)
        at = np.minimum(np.where(first < at + NORMAL, first, later), ends)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def chunk_sets(data: np.ndarray, offsets: np.ndarray) -> list[Chunks]:
    """The distinct chunks of each text."""
    starts = chunk_starts(data, offsets)
    digests, sizes = run_hashes(data, starts).tolist(), np.diff(starts, append=len(data)).tolist()
    cuts = np.searchsorted(starts, offsets).tolist()
    return [dict(zip(digests[a:b], sizes[a:b], strict=True)) for a, b in zip(cuts, cuts[1:])]


def containment(a: Chunks, b: Chunks) -> float:
    """The share of ``a``'s bytes that lies in chunks which ``b`` has too; for an empty ``a``, 1 if ``b`` is empty."""
    return sum(a[x] for x in a.keys() & b.keys()) / sum(a.values()) if a else float(not b)


def written(chunks: Chunks) -> str:
    """A fingerprint as text: ``digest:bytes`` of each chunk in order of digest."""
    return " ".join(f"{digest:016x}:{size:x}" for digest, size in sorted(chunks.items()))


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id, text`` to partitions by ascending ``doc_id``, each followed by a copy of the next one's first row.

    That copy is marked ``tail``.  The last partition gets the document with the smallest id.  The bounds
    are ids that occur in ``docs``, so only a row or two for each partition are copied.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    bounds = sorted({*(found[1] or [])} - {found[0]}) if parts > 1 else []
    ids = F.lit(bounds).cast("array<bigint>")
    part = F.size(F.filter(ids, lambda b: b <= F.col("doc_id")))
    places = F.array(
        F.struct(part.alias("part"), F.lit(False).alias("tail")),
        F.when(F.array_contains(ids, F.col("doc_id")), F.struct((part - 1).alias("part"), F.lit(True).alias("tail"))),
        F.when(F.col("doc_id") == found[0], F.struct(F.lit(len(bounds)).alias("part"), F.lit(True).alias("tail"))),
    )
    return (
        docs.select("doc_id", "text", F.explode(F.array_compact(places)).alias("place"))
        .select("doc_id", "text", "place.part", "place.tail")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("tail", "doc_id", F.xxhash64("text"))
        .drop("part")
    )


def compare_edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`EDITED_COLUMNS` for the rows of one partition of :func:`with_next`, the tail excepted."""
    held: tuple[list, list, list] = ([], [], [])  # the last row, whose successor is still to come

    def rows(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        last = [len(t) - len(t) // 4 for t in texts]
        edited = [t[:n] + f[: len(t) - n] for t, n, f in zip(texts, last, following, strict=True)]
        own = chunk_sets(*text_bytes(pa.array([*texts, following[-1]], pa.large_string())))
        new = chunk_sets(*text_bytes(pa.array(edited, pa.large_string())))
        columns = [
            ids,
            [len(t) for t in texts],
            [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            [written(c) for c in own[:-1]],
            [written(c) for c in new],
            [containment(a, b) for a, b in zip(own, new)],
            [containment(a, b) for a, b in zip(own, own[1:])],
        ]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        names = [x.split()[0] for x in EDITED_COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for piece in pieces(batches):
        new = [piece.column("doc_id").to_pylist(), [t or "" for t in piece.column("text").to_pylist()], piece.column("tail").to_pylist()]
        ids, texts, tails = (a + b for a, b in zip(held, new, strict=True))
        n = min(len(ids) - 1, tails.index(True) if True in tails else len(ids))
        if n > 0:
            yield rows(ids[:n], texts[:n], texts[1 : n + 1])
        held = ids[n:], texts[n:], tails[n:]
    if held[0] and not held[2][0]:
        yield rows(held[0][:1], held[1][:1], [""])


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the next document.

    The next document is that with the next higher ``doc_id``, after the last the first; rows that share an id
    follow each other, and rows without one come first.  ``near_edited`` and ``near_next`` are the share of a
    text's bytes that its edited copy and the next text hold too.  Null texts are empty.
    """
    return with_next(docs).mapInArrow(compare_edited, EDITED_COLUMNS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    prepare_session(spark)
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
