"""Ids of a SentencePiece model of the merge type (BPE), found by backtracking, and the texts that ids stand for.

The library merges neighbours one by one, always the pair whose piece scores best.  The same pieces come out of a
walk from left to right: take the longest piece at a place, go on to a shorter one or one piece back where it cannot
follow its predecessor, and never return to a place that failed.  Two pieces can stand side by side exactly if
merging their joined text gives them again, and a row of pieces in which all neighbours can is the merged one.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendlens.config import prepare_session
from trendlens.llm.texts import distinct, pieces, run_hashes, text_bytes
from trendlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  #: what a space is in a piece
_PROBE = "ﬁ  Ａ\t\n é "  #: changes under any normalization


def model_path(path: str | None = None) -> str:
    """``path``, or the merge-type model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes each distinct word, with the space before it, once; at most ``capacity`` words and pairs are remembered.

    That needs a model that leaves texts as they are but for one space put before them, and whose pieces have
    spaces only at their beginning and no line ends; others are refused.
    """

    def __init__(self, path: str, capacity: int = 400_000):
        model = SentencePieceProcessor(model_file=path)
        known = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id_of = {model.id_to_piece(i): i for i in known}
        inside = [p for p in self.id_of if SPACE in p.lstrip(SPACE) or "\n" in p]
        if inside or model.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE):
            raise ValueError(f"{path} changes texts or has pieces that hold more than one word")
        self.score = {p: model.get_score(i) for p, i in self.id_of.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.reached = ahocorasick.Automaton()  # only pieces that merging can give
        for piece in self.id_of:
            if self.merged(piece) == [piece]:
                self.reached.add_word(piece, piece)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.reached), p[:1]) for p in self.reached if len(p) > 1}
        self.reached.make_automaton()
        self.capacity = capacity
        self.words: dict[int, bytes] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best-scored pair first, the leftmost of equals."""
        found = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(found, found[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return found
            at = scores.index(best)
            found[at : at + 2] = [found[at] + found[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joined text is merged anew."""
        pair = (left, right)
        known = self.neighbours.get(pair)
        if known is None:
            known = self.neighbours[pair] = self.merged(left + right) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word by backtracking; a character without a piece stands alone."""
        longest = list(word)
        for end, piece in self.reached.iter(word):
            longest[end + 1 - len(piece)] = piece  # a longer match ends later
        failed = bytearray(len(word) + 1)
        found: list[str] = []
        at, piece = 0, longest[0]
        while True:
            after = at + len(piece)
            if not failed[after] and (not found or self.compatible(found[-1], piece)):
                found.append(piece)
                if after == len(word):
                    return found
                at, piece = after, longest[after]
                continue
            while len(piece) == 1:  # nothing shorter starts here
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
            piece = self.shorter[piece]

    def word_ids(self, word: str) -> bytes:
        """The ids of a word; a piece without one has those of its bytes."""
        found: list[int] = []
        for piece in self.split(word.replace(" ", SPACE)):
            known = self.id_of.get(piece)
            found += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return np.array(found, "<u4").tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, firsts)`` of all texts, each between the begin and the end id."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)  # a text begins as if a space stood before it
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        starts = word_starts(data, offsets)
        hashes, where, which = distinct(run_hashes(data, starts))
        for known in (self.words, self.neighbours):
            if len(known) > self.capacity:
                known.clear()
        raw, stops, found = data.tobytes(), np.append(starts[1:], len(data)), []
        for name, a, b in zip(hashes.tolist(), starts[where].tolist(), stops[where].tolist(), strict=True):
            if name not in self.words:
                self.words[name] = self.word_ids(raw[a:b].decode("utf-8", "replace"))
            found.append(self.words[name])
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        count, first = sizes[which], (np.cumsum(sizes) - sizes)[which]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        edges = ends[np.searchsorted(starts, offsets)]
        n = len(edges) - 1
        both = np.insert(ids, np.stack([edges[:-1], edges[1:]], axis=1).ravel(), np.tile([self.begin, self.end], n))
        return both, edges + 2 * np.arange(n + 1)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts and line ends begin and end, and spaces after anything but a space or what stands for one (E2 96 81)."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81) | (data[1:] == 0x0A) | (data[:-1] == 0x0A)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text between the begin and the end id, as little-endian 32-bit integers.

    A null or empty text has only those two.  Every row gives one, also if rows share an id or have none.
    """
    file = model_path(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids, firsts = piece_encoder(file).encode(*text_bytes(piece.column("text")))
            raw, places = ids.astype("<u4").tobytes(), 4 * firsts
            packed = [raw[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text that the library decodes from the ids of :func:`encode_texts`."""
    file = model_path(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=file)
        for batch in batches:
            texts = [processor.decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; return the number and the digest of each one's ids, and its decoded text's digest."""
    prepare_session(spark)
    found = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
