"""Token-id files in patched frame-of-reference blocks.

A segment holds the ids of some thousand documents in one binary value, in blocks of 128
ids.  A block stores its smallest id and the distance of each id from it, packed at the
width that fits nine tenths of the distances; the others stand in an exception list.  An
index of block starts lets a reader decode any range of ids alone.  Segments are rows of
Parquet files, so Spark writes them atomically and reads them from any store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trendlens.config import prepare_session, run_dir
from trendlens.llm.texts import pieces, text_bytes
from trendlens.llm.tokens import encoder, tokenizer_path
from trendlens.sources.tables import read_table

BLOCK = 128
TYPICAL = 0.9  #: the share of a block's distances that the packed width must fit
_HEADER = struct.Struct("<II")  #: ids, exceptions
FILE_COLUMNS = "part int, segment int, doc_ids array<bigint>, sizes array<int>, ids binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids: header, block index, exceptions, packed distances."""
    if not len(ids):
        return _HEADER.pack(0, 0)
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)).astype(np.uint32).reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    gap = blocks - low[:, None]
    nth = int(TYPICAL * BLOCK)
    width = np.ceil(np.log2(np.partition(gap, nth, axis=1)[:, nth].astype(np.float64) + 1)).astype(np.uint8)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    row, place = np.nonzero(gap.astype(np.uint64) >> width[:, None].astype(np.uint64))
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        bits = np.unpackbits(gap[some].astype(">u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2)[:, :, 32 - w :]
        packed[starts[some][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(some), -1), axis=1)
    head = _HEADER.pack(len(ids), len(row))
    parts = (starts.astype("<u4"), low.astype("<u4"), width, (row * BLOCK + place).astype("<u4"), gap[row, place].astype("<u4"), packed)
    return head + b"".join(x.tobytes() for x in parts)


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a value of :func:`pack_ids`; only their blocks are decoded."""
    n, odd = _HEADER.unpack_from(data)
    start, stop, _ = slice(start, stop).indices(n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    count, at, fields = -(-n // BLOCK), _HEADER.size, []
    for kind, many in (("<u4", count), ("<u4", count), ("u1", count), ("<u4", odd), ("<u4", odd)):
        fields.append(np.frombuffer(data, kind, many, at))
        at += fields[-1].nbytes
    starts, low, width, place, over = fields
    packed = np.frombuffer(data, np.uint8, offset=at)
    first, last = start // BLOCK, -(-stop // BLOCK)
    gap = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        some = np.flatnonzero(width[first:last] == w)
        if w:
            bits = np.unpackbits(packed[starts[first:last][some].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)], axis=1)
            wide = np.zeros((len(some), BLOCK, 32), np.uint8)
            wide[:, :, 32 - w :] = bits.reshape(len(some), BLOCK, w)
            gap[some] = np.packbits(wide, axis=2).view(">u4")[:, :, 0]
    a, b = np.searchsorted(place, [first * BLOCK, last * BLOCK])
    gap.reshape(-1)[place[a:b] - first * BLOCK] = over[a:b]
    return (gap + low[first:last, None]).reshape(-1)[start - first * BLOCK : stop - first * BLOCK]


def write_id_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of all texts to new files under ``path``, in ascending ``doc_id`` order.

    Each text is followed by ``end_id``, so an empty or null text has one id.  Documents without
    an id come first; rows that share an id are all written.
    """
    file = tokenizer_path(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for segment, piece in enumerate(pieces(batches)):
            ids, firsts = encoder(file).encode(*text_bytes(piece.column("text")), end_id)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "segment": pa.array([segment], pa.int32()),
                    "doc_ids": pa.array([piece.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([np.diff(firsts)], pa.list_(pa.int32())),
                    "ids": pa.array([pack_ids(ids)], pa.binary()),
                }
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_COLUMNS).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id, start, n_tokens, ids_crc32`` as the files hold them.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is the checksum of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(FILE_COLUMNS).parquet(path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("sizes")[row].values.to_numpy()
                ids = unpack_ids(batch.column("ids")[row].as_py()).astype("<u4")
                ends = np.cumsum(sizes, dtype=np.int64)
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                same = {name: pa.array(np.full(len(sizes), batch.column(name)[row].as_py(), np.int32)) for name in ("part", "segment")}
                yield pa.RecordBatch.from_pydict(
                    same | {"doc_id": batch.column("doc_ids")[row].values, "start": pa.array(ends - sizes), "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                )

    found = segments.mapInArrow(decode, "part int, segment int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = segments.select("part", "segment", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("part_start"))
    within = sizes.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start"))
    start = (F.col("start") + F.col("part_start") + F.col("segment_start")).alias("start")
    return found.join(within, ["part", "segment"]).join(parts, "part").select("doc_id", start, "n_tokens", "ids_crc32")


def document_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and return what the files say of each document."""
    prepare_session(spark)
    path = run_dir(spark, "document_ids")
    write_id_files(read_table(spark, tables_dir, "documents"), path)
    return read_id_files(spark, path)
