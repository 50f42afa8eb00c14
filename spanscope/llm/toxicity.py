"""Toxic documents and the sentences that make them so, learned from document labels.

Labels mark whole documents, but a toxic document is mostly harmless text, so
it counts as a bag of sentences of which at least one offends. A logistic
model scores every sentence by its words; noisy-or combines the
sentence scores into the document's score, and its error at the document's
label trains the word weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.storage import stored
from spanscope.llm.words import Texts, letter_words, slices, word_beginnings

_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_BEGINNINGS = (4, 6, 8)
#: Documents with at least this score count as toxic.
REJECTED = 0.7
SCORES = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"


class Sentences:
    """The sentences of a batch of texts and the features of their words.

    A word's features are the word itself and its first letters, so that
    compounds and inflected forms of a word have something in common.
    """

    def __init__(self, texts: Texts):
        after = np.flatnonzero(_ENDS[texts.data]) + 1
        self.begins = np.union1d(after[after < len(texts.data)], texts.offsets[:-1])
        self.ranges = np.searchsorted(self.begins, texts.offsets)
        starts, words, _ = letter_words(texts)
        owner = np.searchsorted(self.begins, starts, side="right") - 1
        self.filled = np.bincount(owner, minlength=len(self.begins)) > 0
        owners, features = [owner], [words]
        for length, beginnings, longer in word_beginnings(texts, starts, max(_BEGINNINGS)):
            if length in _BEGINNINGS:
                owners.append(owner[longer])
                features.append(beginnings[longer])
        self.owner, self.feature = np.concatenate(owners), np.concatenate(features)

    def known(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (sentence, place in the sorted vocabulary) pairs."""
        if not len(vocabulary):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[vocabulary >> np.uint64(48)] = True
        likely = np.flatnonzero(maybe[self.feature >> np.uint64(48)])
        place = np.minimum(np.searchsorted(vocabulary, self.feature[likely]), len(vocabulary) - 1)
        exact = vocabulary[place] == self.feature[likely]
        pairs = np.unique(self.owner[likely[exact]] * len(vocabulary) + place[exact])
        return pairs // len(vocabulary), pairs % len(vocabulary)


@dataclass
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the weight of every sentence."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        """Log-odds that each sentence offends; one without words can't."""
        sentence, place = sentences.known(self.vocabulary)
        found = np.bincount(sentence, self.weights[place], minlength=len(sentences.begins))
        return np.where(sentences.filled, self.bias + found, -np.inf)


def fit(bags: list[tuple[np.ndarray, np.ndarray, int, int]], vocabulary: np.ndarray, steps: int = 800) -> ToxicityModel:
    """Train on (sentence numbers, feature places, number of sentences, label) per document.

    Gradient steps lower the log loss of the noisy-or of each document's sentences.
    """
    labels = np.array([label for _, _, _, label in bags], dtype=float)
    counts = np.array([max(count, 1) for _, _, count, _ in bags])
    first = np.cumsum(counts) - counts
    bag = np.repeat(np.arange(len(bags)), counts)
    sentence = np.concatenate([own + begin for (own, _, _, _), begin in zip(bags, first)])
    feature = np.concatenate([places for _, places, _, _ in bags])

    parameters = np.append(np.zeros(len(vocabulary)), np.log(labels.mean() / counts.mean()))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        logits = parameters[-1] + np.bincount(sentence, parameters[feature], minlength=len(bag))
        chance = 1 / (1 + np.exp(-logits))
        harmless = np.maximum(np.bincount(bag, np.logaddexp(0, logits), minlength=len(bags)), 1e-9)
        pull = np.where(labels == 1, -1 / np.expm1(np.minimum(harmless, 500)), 1.0)
        slope = chance * pull[bag]
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(vocabulary)), slope.sum()) / len(bags)
        gradient[:-1] += 1e-6 * parameters[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(vocabulary, parameters[:-1], float(parameters[-1]))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> ToxicityModel:
    """Fit the model on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; null counts as unlabelled). The vocabulary holds the
    features whose document frequency differs between the two labels by more
    than chance explains. If there is none, as with a single label, every sentence gets
    the same low score.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            sentences = Sentences(texts)
            text = np.searchsorted(sentences.ranges, sentences.owner, side="right") - 1
            order = np.lexsort((sentences.feature, text))
            text, feature = text[order], sentences.feature[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
            toxic = part.column("toxic").to_numpy()
            yield pa.RecordBatch.from_pydict({"feature": feature[new].view(np.int64), "toxic": toxic[text[new]]})

    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("documents") * share
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    counted = rows.mapInArrow(features, "feature long, toxic int").groupBy("feature").agg(F.count("*").alias("documents"), F.sum("toxic").alias("toxic"))
    telling = counted.where("documents >= 3").withColumn("surprise", surprise).where("surprise >= 2")
    vocabulary = np.sort(np.array([r.feature for r in telling.select("feature").collect()], dtype=np.int64).view(np.uint64))
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), -12.0)

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            sentences = Sentences(texts)
            number = np.cumsum(sentences.filled) - 1
            sentence, place = sentences.known(vocabulary)
            edges = np.searchsorted(sentence, sentences.ranges)
            begin = np.append(number + ~sentences.filled, number[-1] + 1)[sentences.ranges]
            yield pa.RecordBatch.from_pydict(
                {
                    "sentences": pa.array([(number[sentence[a:b]] - first).astype(np.int32).tobytes() for a, b, first in zip(edges, edges[1:], begin)], pa.binary()),
                    "places": pa.array([place[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    "count": np.diff(begin),
                    "toxic": part.column("toxic"),
                }
            )

    found = rows.mapInArrow(bags, "sentences binary, places binary, count long, toxic int").collect()
    return fit([(np.frombuffer(r.sentences, np.int32), np.frombuffer(r.places, np.int32), r["count"], r.toxic) for r in found], vocabulary)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``score`` from 0 to 1, and ``offending``: start, end
    (in characters) and score of each sentence more likely offending than not.
    Null and empty texts have no sentence and score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            sentences = Sentences(texts)
            begins, ranges, logits = sentences.begins, sentences.ranges, model.value.logits(sentences)
            harmless = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
            scores = -np.expm1(harmless[ranges[:-1]] - harmless[ranges[1:]])
            ends = np.append(begins[1:], len(texts.data))
            offending = [[] for _ in range(len(texts))]
            for k in np.flatnonzero(logits > 0):
                text = int(np.searchsorted(ranges, k, side="right")) - 1
                begin = texts.offsets[text]
                before, own = (len(texts.data[a:b].tobytes().decode()) for a, b in ((begin, begins[k]), (begins[k], ends[k])))
                offending[text].append({"start": before, "end": before + own, "score": float(1 / (1 + np.exp(-logits[k])))})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "score": np.clip(scores, 0, 1), "offending": pa.array(offending, kind)}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(judge, SCORES)
