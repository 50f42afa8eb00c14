"""Removal of lines and passages that an earlier document, or the same one, already has.

Every repeated line goes, however short. So that a passage pasted into the
middle of a line is found too, lines are also cut into parts: sentences, and
the pieces of a sentence from one capitalised word to the next. Text without
such marks is also cut at words chosen by their own hash, which are the same
wherever a passage stands. Runs of repeated parts go if they are long enough
not to be chance. Case and white space don't count. The first document with a
line or part keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanscope.llm.words import IS_SPACE, Texts, mix, slices, span_hashes, word_starts

_STOPS = np.isin(np.arange(256), list(b".!?:;"))
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
#: One word in so many begins a part by its hash.
_CHOSEN = 8
_POWER = np.cumprod(np.full(1 << 16, 0xD6E8FEB86659FD93, dtype=np.uint64))
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _word_starts(texts: Texts) -> np.ndarray:
    """First bytes of words; in scripts without spaces (Thai to Khmer, Chinese, Japanese) each character is one."""
    data, starts = texts.data, word_starts(texts)
    high = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    if not len(high):
        return starts
    lead, second = data[high], data[high + 1]
    southern = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    alone = high[southern | (lead >= 0xE3)]
    after = alone[alone + 3 < len(data)] + 3
    return np.union1d(starts, np.concatenate([alone, after[~IS_SPACE[data[after]]]]))


class Units:
    """The words of a batch of texts, and the digests of the units that they form.

    ``kinds`` has the lines first, then the parts of lines, then the parts
    between words chosen by hash, which line breaks don't end: for each kind
    the number of each unit's first word, and its digest.
    """

    def __init__(self, texts: Texts):
        data = texts.data
        starts = self.starts = _word_starts(texts)
        words, self.ranges = span_hashes(data, starts), np.searchsorted(starts, texts.offsets)
        own = self.ranges[:-1][self.ranges[:-1] < len(starts)]
        line, part = np.ones(len(starts), dtype=bool), np.ones(len(starts), dtype=bool)
        if len(starts) > 1:
            breaks = np.cumsum(data == 10)
            last = starts[1:] - 1
            gap = IS_SPACE[data[last]]
            while (more := gap & IS_SPACE[data[last]]).any():  # back to the end of the word before
                last = np.where(more, last - 1, last)
            second = np.minimum(starts[1:] + 1, len(data) - 1)
            capital = _CAPITAL[data[starts[1:]]] | (data[starts[1:]] == 0xC3) & (data[second] < 0x9F)
            line[1:] = breaks[starts[1:]] > breaks[last]
            line[own] = True
            part[1:] = _STOPS[data[last]] | line[1:] | capital
        chosen = words % np.uint64(_CHOSEN) == 0
        chosen[own] = True
        visible = np.concatenate([[0], np.cumsum(~IS_SPACE[data] & (data & 0xC0 != 0x80))])
        self.characters = np.diff(visible[np.append(starts, len(data))])
        self.kinds = [(begin, _digests(words, begin, kind)) for kind, begin in enumerate(map(np.flatnonzero, (line, part, chosen)))]

    def of(self, text: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind: how many words each unit of a text has, and its digest."""
        low, high = self.ranges[text], self.ranges[text + 1]
        for begin, digests in self.kinds:
            a, b = np.searchsorted(begin, (low, high))
            yield np.diff(begin[a:b], append=high), digests[a:b]


def _digests(words: np.ndarray, begin: np.ndarray, kind: int) -> np.ndarray:
    """A hash for the words from each beginning to the next; units of different kinds never have the same."""
    if not len(begin):
        return np.zeros(0, dtype=np.int64)
    place = (np.arange(len(words)) - np.repeat(begin, np.diff(begin, append=len(words)))) & 0xFFFF
    return mix(np.add.reduceat(words * _POWER[place], begin) + np.uint64(kind)).view(np.int64)


def _unit_table(docs: DataFrame) -> DataFrame:
    """Each document's distinct unit digests."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            units = Units(texts)
            own = [np.unique(np.concatenate([x for _, x in units.of(k)])) for k in range(len(texts))]
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(x) for x in own])
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "digest": np.concatenate(own)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where("doc_id is not null and text is not null").mapInArrow(digests, "doc_id long, digest long")


def _runs(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of marked words."""
    return np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))).reshape(-1, 2)


def repeated_spans(units: Units, text: int, elsewhere: np.ndarray, least_characters: int, end: int) -> list[tuple[int, int]]:
    """Byte spans of a text's repeated lines, and of its runs of repeated parts with at least ``least_characters``."""
    low, high = units.ranges[text], units.ranges[text + 1]
    marks = []
    for words, digests in units.of(text):
        _, first = np.unique(digests, return_index=True)
        repeated = np.ones(len(digests), dtype=bool)
        repeated[first] = False
        marks.append(np.repeat(repeated | np.isin(digests, elsewhere), words))
    gone = marks[0].copy()
    characters = np.concatenate([[0], np.cumsum(units.characters[low:high])])
    for a, b in _runs(np.logical_or.reduce(marks)):
        if characters[b] - characters[a] >= least_characters:
            gone[a:b] = True
    starts = np.append(units.starts[low:high], end)
    return [(int(starts[a]), int(starts[b])) for a, b in _runs(gone)]


def remove_repeated_passages(docs: DataFrame, least_characters: int = 80) -> DataFrame:
    """Cut from every document the lines and passages that a document with a smaller id has, or its own earlier text.

    ``docs`` has ``doc_id`` (long), ``text`` and any other columns. Returns all
    rows and columns, with the repeats gone from ``text`` and listed in
    ``removed``: start and end of each in the original text, in characters (a
    column of that name in ``docs`` is replaced). Whole lines count whatever
    their length, passages within lines from ``least_characters`` on, white
    space left out. A text that is repeated
    from end to end becomes empty; null texts stay null. Rows that repeat an id
    count as one document, and rows without an id only lose what they repeat
    themselves.
    """
    docs = docs.drop("removed").withColumn("text", F.col("text").cast("string"))
    units = _unit_table(docs)
    shared = units.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    repeats = units.join(shared, "digest").where("doc_id > first").groupBy(F.col("doc_id").alias("repeating")).agg(F.collect_set("digest").alias("__repeats"))
    fields = T.StructType([*docs.schema.fields, T.StructField("removed", SPANS)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            units = Units(texts)
            kept, removed = [], []
            for k, (text, elsewhere) in enumerate(zip(part.column("text"), part.column("__repeats"))):
                digests = elsewhere.values.to_numpy() if elsewhere.is_valid else np.zeros(0, dtype=np.int64)
                spans = repeated_spans(units, k, digests, least_characters, int(texts.offsets[k + 1]))
                at, rest, gone, place = int(texts.offsets[k]), [], [], 0
                for start, end in [*spans, (int(texts.offsets[k + 1]),) * 2]:
                    before, own = (texts.data[a:b].tobytes().decode() for a, b in ((at, start), (start, end)))
                    rest.append(before)
                    place += len(before)
                    gone.append({"start": place, "end": place + len(own)})
                    place += len(own)
                    at = end
                kept.append("".join(rest) if text.is_valid else None)
                removed.append(gone[:-1])
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(kept, part.schema.field("text").type))
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield part.drop_columns("__repeats").append_column("removed", pa.array(removed, spans))

    joined = docs.join(repeats, docs.doc_id == repeats.repeating, "left").select(*(docs[c] for c in docs.columns), "__repeats")
    return joined.mapInArrow(cut, fields)
