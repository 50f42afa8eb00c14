"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters of its
words. All models share one table per n-gram length: sorted n-gram hashes with
one row of probabilities per hash. A text belongs to the language that needs
the fewest bits per character, and its entropy tells whether it looks like
that language at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.words import NO_LETTER, Texts, letter_words, mix, slices, word_ends

ORDER = 5
_DISCOUNT = 0.75
_EDGE = 32  # a space stands before and after every word
_REMEMBERED_WORDS = 1_000_000


def ngram_hashes(characters: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters that end at each position; the first positions are cut short."""
    total = np.full(len(characters), length, dtype=np.uint64)
    for back in range(length):
        total[back:] = mix(total[back:] + characters[: len(characters) - back].astype(np.uint64) * np.uint64(2 * back + 3))
    return total


def word_characters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters of ' word ' for each word, each word's start, and each character's place in its word."""
    text = "".join(f" {word.lower()} " for word in words)
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.flatnonzero(characters == _EDGE)[::2]
    return characters, starts, np.arange(len(characters)) - np.repeat(starts, np.diff(starts, append=len(characters)))


@dataclass
class LanguageModels:
    """``seen[n]`` has the sorted hashes of n-grams of length n + 1.

    ``chance[n]`` is the discounted probability of an n-gram's last character
    after the others, ``rest[n]`` what an n-gram as a context leaves to shorter
    contexts; both have one column per language.
    """

    languages: list[str]
    seen: list[np.ndarray] = field(default_factory=list)
    chance: list[np.ndarray] = field(default_factory=list)
    rest: list[np.ndarray] = field(default_factory=list)
    most_bits: np.ndarray | None = None

    def word_bits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word and its end, and their number of characters."""
        characters, starts, place = word_characters(words)
        odds = np.full((len(characters), len(self.languages)), 1 / 4096)
        context = None
        for n in range(ORDER):
            if n:
                left = np.ones_like(odds)
                left[1:] = context[:-1]
                odds *= left
            if not len(self.seen[n]):  # no word had so many characters
                break
            hashes = ngram_hashes(characters, n + 1)
            at = np.minimum(np.searchsorted(self.seen[n], hashes), len(self.seen[n]) - 1)
            known = (self.seen[n][at] == hashes) & (place >= n)
            if not n:
                odds *= 0.01
            odds[known] += self.chance[n][at[known]]
            context = np.ones_like(odds)
            context[known] = self.rest[n][at[known]]
        bits = -np.log2(odds)
        bits[starts] = 0
        return np.add.reduceat(bits, starts), np.diff(starts, append=len(characters)) - 1


def fit(counts: dict[str, tuple[list[str], np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's words and their counts.

    The longest n-grams, and those at a word's start, count as often as they
    occur; shorter ones count the different characters found before them.
    """
    models = LanguageModels(sorted(counts))
    found = []
    for language in models.languages:
        words, times = counts[language]
        characters, starts, place = word_characters(words)
        times = np.repeat(times, np.diff(starts, append=len(characters)))
        levels = []
        longer = None
        for n in reversed(range(ORDER)):
            hashes = ngram_hashes(characters, n + 1)
            full = place >= n
            own, first, number = np.unique(hashes[full], return_index=True, return_inverse=True)
            positions = np.flatnonzero(full)
            weight = times[positions].astype(float)
            if longer is not None:
                inner = place[positions] > n
                _, once = np.unique(longer[positions[inner]], return_index=True)
                weight = np.where(inner, 0.0, weight)
                weight[np.flatnonzero(inner)[once]] = 1.0
            total = np.bincount(number, weight, minlength=len(own))
            levels.append((own, total, positions[first]))
            longer = hashes
        found.append((characters, levels[::-1]))
    for n in range(ORDER):
        seen = np.unique(np.concatenate([levels[n][0] for _, levels in found]))
        models.seen.append(seen)
        models.chance.append(np.zeros((len(seen), len(found))))
        models.rest.append(np.ones((len(seen), len(found))))
    for column, (characters, levels) in enumerate(found):
        for n, (own, total, example) in enumerate(levels):
            if n:
                before = ngram_hashes(characters, n)[example - 1]
                context, number = np.unique(before, return_inverse=True)
            else:
                context, number = None, np.zeros(len(own), dtype=np.int64)
            mass = np.bincount(number, total)
            discounted = np.maximum(total - _DISCOUNT, 0) / mass[number]
            models.chance[n][np.searchsorted(models.seen[n], own), column] = discounted
            if n:
                models.rest[n - 1][np.searchsorted(models.seen[n - 1], context), column] = 1 - np.bincount(number, discounted)
    return models


class _Memory:
    """Bits of words already scored by this worker, by word hash; starts anew when full."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.bits = np.zeros((0, len(self.models.languages) + 1), dtype=np.float32)

    def look_up(self, texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Bits in each language and number of characters of each word."""
        own, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, own)
        new = np.ones(len(own), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != own[inside]
        if new.any():
            if len(self.hashes) > _REMEMBERED_WORDS:
                self.clear()
                new[:] = True
                at = np.zeros(len(own), dtype=np.int64)
            begin = starts[first[new]]
            end = word_ends(texts, begin, NO_LETTER)
            data = texts.data.tobytes()
            bits, length = self.models.word_bits([data[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())])
            self.bits = np.insert(self.bits, at[new], np.column_stack([bits, length]).astype(np.float32), axis=0)
            self.hashes = np.insert(self.hashes, at[new], own[new])
        return self.bits[np.searchsorted(self.hashes, own)][number]


def text_bits(memory: _Memory, texts: Texts) -> np.ndarray:
    """Bits per character of each text in each language; NaN for texts without a word."""
    starts, hashes, ranges = letter_words(texts)
    if not len(starts):
        return np.full((len(texts), len(memory.models.languages)), np.nan)
    sums = np.vstack([np.zeros(memory.bits.shape[1]), np.cumsum(memory.look_up(texts, starts, hashes), axis=0, dtype=np.float64)])
    own = sums[ranges[1:]] - sums[ranges[:-1]]
    with np.errstate(invalid="ignore", divide="ignore"):
        return own[:, :-1] / own[:, -1:]


def train(docs: DataFrame, documents_per_language: int = 600) -> LanguageModels | None:
    """Fit on at most ``documents_per_language`` whole texts of each language, chosen by a hash of their ids.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a text or
    language are not used. A quarter of the sample is kept from the models and
    sets, for each language, the entropy above which a text is rejected: the
    99.5 % quantile. Returns None without any usable row.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= documents_per_language).select("doc_id", F.col("lang").alias("spoken"), (F.col("rank") % 4 == 0).alias("kept"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    word = F.explode(F.split(F.lower("text"), r"[\x00-@\[-`{-\x7f]+")).alias("word")
    rows = sample.where("not kept").select("spoken", word).where("word <> ''").groupBy("spoken", "word").count().collect()
    counts: dict[str, tuple[list, list]] = {}
    for row in rows:
        words, times = counts.setdefault(row.spoken, ([], []))
        words.append(row.word)
        times.append(row["count"])
    if not counts:
        return None
    models = fit({language: (words, np.array(times)) for language, (words, times) in counts.items()})
    kept = identify(sample.where("kept").drop("kept"), models).select("lang_pred", "bits").where("bits is not null")
    limits = {r.lang_pred: r.most for r in kept.groupBy("lang_pred").agg(F.percentile("bits", F.lit(0.995)).alias("most")).collect()}
    models.most_bits = np.array([limits.get(language, np.inf) for language in models.languages])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, sharpness: float = 8.0) -> DataFrame:
    """The language of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``lang_pred``, ``score`` (how clearly this language
    beats the others, 0 to 1), ``bits`` per character, and ``accepted``: false
    if the text is unlike even its best language. A null text or one without a
    letter is ``und`` with score 0, as is every text without any model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        memory = _Memory(known) if known else None
        for part, texts in slices(batches):
            count = len(texts)
            bits = text_bits(memory, texts) if known else np.full((count, 1), np.nan)
            some = ~np.isnan(bits[:, 0])
            for k in np.flatnonzero(some):
                text = texts.data[texts.offsets[k] : texts.offsets[k + 1]]
                if NO_LETTER[text[:64]].all() or (text[:64] > 127).any():
                    some[k] = any(map(str.isalpha, text.tobytes().decode()))
            bits[~some] = 0
            best = bits.argmin(axis=1)
            least = bits[np.arange(count), best]
            share = 1 / np.exp2(sharpness * (least[:, None] - bits)).sum(axis=1)
            accepted = some & (least <= known.most_bits[best]) if known and known.most_bits is not None else some
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "lang_pred": pa.array([known.languages[b] if ok else "und" for b, ok in zip(best, some)], pa.string()),
                    "score": np.where(some, share, 0.0),
                    "bits": pa.array(least, pa.float64(), mask=~some),
                    "accepted": accepted,
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(name, "doc_id long, lang_pred string, score double, bits double, accepted boolean")
