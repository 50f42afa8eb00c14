"""Quality of documents, judged by learned vectors of their words and character sequences.

Every word and every sequence of three to five characters has a vector, found
by a hash. A document's vector is the mean of them, and a softmax layer turns
it into the chance of each label. Stochastic gradient descent trains vectors
and layer together. Character sequences may begin or end at the edge of a
word, and capitals and punctuation count. A word that repeats the one before
it has one more vector, the same for all such words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.storage import stored
from spanscope.llm.words import IS_SPACE, Texts, distinct_constants, mix, slices, span_hashes, word_starts

BUCKET_BITS = 18
_SLICE_BYTES = 1 << 20
_LENGTHS = (3, 4, 5)
_SPACE = 32
#: Bucket of a feature that every text has, so that an empty one has a vector too.
_TEXT = 0
#: Bucket of any word that repeats the one before it.
_DITTO = 1

_CASED = distinct_constants(256, 1 << 31)
_CASED[IS_SPACE] = 0
_PLACE = distinct_constants(max(_LENGTHS), 1 << 32)


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every word and character sequence, one kind after the other."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield np.arange(len(texts)), np.full(len(texts), _TEXT)
    starts = word_starts(texts)
    text, words = np.searchsorted(texts.offsets, starts, side="right") - 1, span_hashes(texts.data, starts, _CASED)
    yield text, (words >> shift).astype(np.int64)
    again = text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])]
    yield again, np.full(len(again), _DITTO)
    firsts = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    characters = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    characters[(characters < 128) & IS_SPACE[np.minimum(characters, 127)]] = _SPACE
    characters = np.insert(characters, firsts, _SPACE)
    firsts = firsts + np.arange(len(firsts))
    space = characters == _SPACE
    mixed = mix(characters)
    for length in _LENGTHS:
        windows = len(characters) - length + 1
        if windows > 0:
            total = sum(mixed[k : k + windows] * _PLACE[k] for k in range(length))
            broken = np.logical_or.reduce([space[k : k + windows] for k in range(1, length - 1)])
            begin = np.flatnonzero(~broken)
            yield np.searchsorted(firsts, begin, side="right") - 1, (mix(total[begin] + np.uint64(length)) >> shift).astype(np.int64)


@dataclass
class QualityModel:
    """Feature vectors by bucket, and the output layer's weights for both labels."""

    vectors: np.ndarray
    layer: np.ndarray

    def pulls(self) -> np.ndarray:
        """What each bucket adds to the log-odds of label 1; a document's log-odds are their mean."""
        return self.vectors @ (self.layer[1] - self.layer[0])


def fit(bags: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, steps: int = 24_000, rate: float = 0.3) -> QualityModel:
    """Train on (distinct buckets, their counts, label) per document, one document a step."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer = np.zeros((2, size), dtype=np.float32)
    bags = [(buckets, (counts / counts.sum()).astype(np.float32), label) for buckets, counts, label in bags]
    order = [random.permutation(len(bags)) for _ in range(-(-steps // len(bags)))] if bags else []
    for step, k in enumerate(np.concatenate(order)[:steps] if order else []):
        buckets, weights, label = bags[k]
        mean = weights @ vectors[buckets]
        odds = layer @ mean
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        pace = rate * (1 - step / steps)
        back = error @ layer
        layer -= pace * np.outer(error, mean)
        vectors[buckets] -= pace * back
    return QualityModel(vectors, layer)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4_000) -> QualityModel:
    """Fit the model on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null counts as unlabelled). Without labels every text
    scores one half.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").dropDuplicates(["doc_id"])
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality"), "labelled")

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, limit=_SLICE_BYTES):
            found = np.concatenate([(text << BUCKET_BITS) + bucket for text, bucket in features(texts)])
            found, counts = np.unique(found, return_counts=True)
            ranges = np.searchsorted(found, np.arange(len(texts) + 1) << BUCKET_BITS)
            columns = [
                pa.array([array[a:b].astype(np.int32).tobytes() for a, b in zip(ranges, ranges[1:])], pa.binary())
                for array in (found & (1 << BUCKET_BITS) - 1, counts)
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, part.column("quality")], ["doc_id", "buckets", "counts", "quality"])

    found = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "quality").mapInArrow(bags, "doc_id long, buckets binary, counts binary, quality int")
    found = sorted(found.collect(), key=lambda r: (r.doc_id, r.buckets))
    return fit([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.counts, np.int32), r.quality) for r in found])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance of good quality, for every row of ``docs`` (``doc_id``, ``text``).

    Null counts as empty text, which scores what texts in general do.
    """
    pulls = docs.sparkSession.sparkContext.broadcast(model.pulls())

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, limit=_SLICE_BYTES):
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for text, bucket in features(texts):
                total += np.bincount(text, pulls.value[bucket], minlength=len(texts))
                count += np.bincount(text, minlength=len(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-total / count))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, score double")
