"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair tokenizers split a text into words before they merge anything, so
equal pieces between such splits always have equal ids. Texts are cut at
places where every tokenizer of this kind splits: before white space, full
stops and commas that follow a letter, and between a line break and a letter.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from spanscope.llm.words import IS_SPACE, Texts, distinct_constants, span_hashes

REMEMBERED_PIECES = 1_500_000
#: Text bytes encoded at once; more only takes more memory.
ENCODED_BYTES = 1 << 20

_EXACT = distinct_constants(256, 1 << 30)
_FOLDED = _EXACT.copy()  # for tokenizers that don't tell A-Z from a-z
_FOLDED[65:91] = _FOLDED[97:123]

_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_VISIBLE = np.array([32 < b < 127 for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".,"))
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF, which are letters but for the two signs below
_SIGNS = (0x97, 0xB7)


def piece_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which texts may be cut without changing any token."""
    data = texts.data
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    latin = np.zeros(len(data), dtype=bool)
    latin[1:] = (data[:-1] == _LATIN_LEAD) & ~np.isin(data[1:], _SIGNS)
    letter = _ASCII_LETTER[data] | latin
    solid = _VISIBLE[data] | latin
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (solid[:-1] & IS_SPACE[data[1:]]) | (letter[:-1] & _STOP[data[1:]])
    cut[2:] |= solid[:-2] & (data[1:-1] == 10) & _ASCII_LETTER[data[2:]]
    firsts = texts.offsets[:-1]
    cut[firsts[firsts < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with one tokenizer and remembers the ids of the pieces it has seen.

    Pieces are known by 64-bit hashes of their bytes, which keeps the memory
    of a worker small; it starts anew when it holds ``REMEMBERED_PIECES``.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        steps = json.loads(definition)["normalizer"] or {}
        folds = any(step["type"] == "Lowercase" for step in [steps, *steps.get("normalizers", [])] if step)
        self.byte_values = _FOLDED if folds else _EXACT
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int32)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 20, dtype=np.int32)
        self.used = 0

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and return where their ids begin and how many each has."""
        counts, first = [], self.used
        for start in range(0, len(pieces), 5_000):
            some = pieces[start : start + 5_000]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            flat = np.array(found.ids, dtype=np.int32)
            if self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(flat) + (1 << 20), dtype=np.int32)])
            self.ids[self.used : self.used + len(flat)] = flat
            self.used += len(flat)
            counts.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(some)))
        lengths = np.concatenate(counts).astype(np.int32)
        return (first + np.cumsum(lengths) - lengths).astype(np.int32), lengths

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's range of them as offsets."""
        starts = piece_starts(texts)
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        own, first, number = np.unique(span_hashes(texts.data, starts, self.byte_values), return_index=True, return_inverse=True)
        if len(self.hashes) + len(own) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, own)
        new = np.ones(len(own), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != own[inside]
        if new.any():
            ends = np.append(starts[1:], len(texts.data))[first[new]]
            data = texts.data.tobytes()
            begins, lengths = self._learn([data[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends.tolist())])
            self.begins = np.insert(self.begins, at[new], begins)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], own[new])
        place = np.searchsorted(self.hashes, own)[number]
        length = self.lengths[place].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begins[place] - total[:-1], length)]
        return ids, total[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer definition."""
    return PieceEncoder(definition)


def forget_encoders() -> None:
    """Free the memory that encoders take in a worker which now does something else."""
    encoder.cache_clear()


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at a path on the driver (a few MB), for use in tasks."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def with_end(ids: np.ndarray, ranges: np.ndarray, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Put the id ``end`` after each text's ids."""
    return np.insert(ids, ranges[1:], end), ranges + np.arange(len(ranges))
