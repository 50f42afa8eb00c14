"""Words of UTF-8 text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space; the letters A-Z count
as a-z. Hashes depend on a word's bytes alone, so they agree between tasks,
runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WORDS_AT_ONCE = 1 << 19
_POSITIONS = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct_constants(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit integers without a pattern, the same in every run."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_BYTE = distinct_constants(256, 0)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[IS_SPACE] = 0
_POWER = np.cumprod(np.full(_POSITIONS, 0x9E3779B97F4A7C15, dtype=np.uint64))
_PLACE = distinct_constants(64, 1 << 20)


class Texts:
    """A few texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.data = whole[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows of about ``limit`` text bytes; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, Texts(part.column(column))
            start = stop


def word_starts(texts: Texts, is_space: np.ndarray = IS_SPACE) -> np.ndarray:
    """Byte positions at which words begin; a text's end also ends its last word."""
    if not len(texts.data):
        return np.zeros(0, dtype=np.int64)
    space = is_space[texts.data]
    after_gap = np.empty(len(space), dtype=bool)
    after_gap[0] = True
    after_gap[1:] = space[:-1]
    firsts = texts.offsets[:-1]
    after_gap[firsts[firsts < len(space)]] = True
    return np.flatnonzero(after_gap & ~space)


def span_hashes(data: np.ndarray, starts: np.ndarray, byte_values: np.ndarray = _BYTE) -> np.ndarray:
    """A hash for each span between successive starts; bytes of value 0 don't count at its end."""
    out = np.empty(len(starts), dtype=np.uint64)
    for first in range(0, len(starts), _WORDS_AT_ONCE):
        own = starts[first : first + _WORDS_AT_ONCE]
        end = starts[first + len(own)] if first + len(own) < len(starts) else len(data)
        begin = own - own[0]
        length = np.diff(begin, append=end - own[0])
        place = (np.arange(end - own[0]) - np.repeat(begin, length)) & (_POSITIONS - 1)
        out[first : first + len(own)] = np.add.reduceat(byte_values[data[own[0] : end]] * _POWER[place], begin)
    return mix(out)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word start bytes, word hashes, and for each text the range of its words as offsets."""
    starts = word_starts(texts)
    return starts, span_hashes(texts.data, starts), np.searchsorted(starts, texts.offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of the whole text if it has fewer words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, words, ranges = word_hashes(texts)
    whole = shingle_hashes(words, size) if len(words) >= size else words
    for first, end in zip(ranges[:-1], ranges[1:]):
        if end - first >= size:
            yield np.unique(whole[first : end - size + 1])
        else:
            yield np.unique(shingle_hashes(words[first:end], size))


def word_ends(texts: Texts, starts: np.ndarray, is_space: np.ndarray) -> np.ndarray:
    """The byte position after each word."""
    if not len(starts):
        return starts
    breaks = np.union1d(np.flatnonzero(is_space[texts.data]), texts.offsets)
    return breaks[np.searchsorted(breaks, starts, side="right")]


#: Bytes between words where only letters matter: all of ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LETTER_VALUES = np.where(NO_LETTER, np.uint64(0), _BYTE)


def letter_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_hashes``, for runs of letters (any byte outside ASCII counts as part of one)."""
    starts = word_starts(texts, NO_LETTER)
    return starts, span_hashes(texts.data, starts, LETTER_VALUES), np.searchsorted(starts, texts.offsets)


def word_beginnings(texts: Texts, starts: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``most`` bytes: a hash of the first bytes of each word, and which words have that many."""
    data = np.append(texts.data, np.zeros(most, dtype=np.uint8))
    total, long_enough = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    last = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")] if len(starts) else starts
    for k in range(most):
        values = LETTER_VALUES[data[starts + k]]
        long_enough = long_enough & (values > 0) & (starts + k < last)
        total = total + values * _POWER[k]
        yield k + 1, mix(total + np.uint64(k + 1)), long_enough
