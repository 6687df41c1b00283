"""Fast token ids for whole texts with a byte-level BPE of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

from trendlens.llm.texts import IS_SPACE, distinct, run_hashes

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes each distinct word once and copies its ids to wherever it stands.

    A byte-level BPE never joins a character with white space after it, so a text can be
    cut before white space and the ids of the parts, end to end, are those of the whole.
    Parts are recognised by a 64-bit hash; at most ``capacity`` are remembered.
    """

    def __init__(self, path: str, capacity: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.nul = self.tokenizer.encode("\0", add_special_tokens=False).ids[0]
        self.capacity = capacity
        self.forget()

    def forget(self) -> None:
        self.slots = np.zeros(1 << 22, np.int32)  # the latest part whose hash ends in these bits
        self.hashes = np.zeros(1, np.uint64)
        self.first, self.count, self.ids = np.zeros(1, np.int32), np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def learn(self, parts: list[str]) -> np.ndarray:
        """Encode new parts: the plain ones as one text with NUL between them, which merges with nothing."""
        plain = [not p[-1].isspace() and "\0" not in p for p in parts]
        entries = np.empty(len(parts), np.int32)
        for chosen, encode in ((True, self._joined), (False, self._apart)):
            some = [i for i, x in enumerate(plain) if x == chosen]
            if some:
                ids, count = encode([parts[i] for i in some])
                entries[some] = np.arange(len(self.count), len(self.count) + len(some))
                self.first = np.append(self.first, (len(self.ids) + np.cumsum(count) - count).astype(np.int32))
                self.count = np.append(self.count, count.astype(np.int32))
                self.ids = np.append(self.ids, ids)
        return entries

    def _apart(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.concatenate(found), np.array([len(x) for x in found])

    def _joined(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "\0".join([*parts, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        between = np.flatnonzero(ids == self.nul)
        if len(between) != len(parts):
            return self._apart(parts)
        return np.delete(ids, between), np.diff(between, prepend=-1) - 1

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, firsts)`` of all texts, each followed by ``end_id``."""
        n = len(offsets) - 1
        starts = part_starts(data, offsets)
        if len(self.count) > self.capacity:
            self.forget()
        hashes = run_hashes(data, starts)
        slots = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int32)
        entry = self.slots[slots]
        new = np.flatnonzero(self.hashes[entry] != hashes)
        if len(new):
            _, where, which = distinct(hashes[new])
            where = new[where]
            raw, stops = data.tobytes(), np.append(starts[1:], len(data))
            cuts = zip(starts[where].tolist(), stops[where].tolist(), strict=True)
            learned = self.learn([raw[a:b].decode("utf-8", "replace") for a, b in cuts])
            self.hashes = np.append(self.hashes, np.empty(len(where), np.uint64))
            self.hashes[learned] = hashes[where]
            self.slots[slots[where]] = learned
            entry[new] = learned[which]
        count = self.count[entry]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[entry] - ends[:-1].astype(np.int32), count) + np.arange(ends[-1], dtype=np.int32)]
        stops = ends[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, stops, end_id), np.concatenate([[0], stops + np.arange(1, n + 1)])


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and white space that follows a character that is surely none.

    White space beyond ASCII begins with the bytes C2, E1, E2 or E3; no cut is made after such a character.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = IS_SPACE[data[1:]] & (data[:-1] > 0x20)
    cut[2:-1] &= data[:-2] != 0xC2
    cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(path)
