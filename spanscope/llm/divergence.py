"""How the sources of a corpus differ in the words they use.

Words are counted in one pass over the texts. Each task collects postings (how
often a source uses a word, and in how many documents) in a block in memory;
a full block leaves it as a run sorted by word. Runs are dealt out by the hash
of their words and merged with a heap, shard by shard, into the frequencies of
all words. Sources are then compared as if they had no words at all, and the
words that they do have stream past once to correct that.

Comparisons are exact: shares are whole parts of 10**9, and sums are integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.storage import stored
from spanscope.llm.words import NO_LETTER, Texts, slices, span_hashes, word_starts

SLICE_BYTES = 2 << 20
BLOCK_POSTINGS = 1_000_000
PAIRS_AT_ONCE = 1 << 20
_MERGED_AT_ONCE = 2_000
#: Added to every count, so that no word is impossible.
PRIOR = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
POSTING = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("count", pa.int64()), ("documents", pa.int64())])


def text_postings(batch: pa.RecordBatch, texts: Texts) -> pa.Table:
    """Occurrences of each word (a run of letters, A-Z in lower case) by language and source.

    ``batch`` has ``lang`` and ``source``; any character outside ASCII counts as a letter.
    """
    starts = word_starts(texts, NO_LETTER)
    if not len(starts):
        return POSTING.empty_table()
    letters = ~NO_LETTER[texts.data]
    before = np.concatenate([[0], np.cumsum(letters)])
    offsets = np.append(before[starts], before[-1]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[texts.data[letters]])).dictionary_encode()
    number, terms = words.indices.to_numpy(), words.dictionary.cast(pa.string())
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    pair, count = np.unique(text * len(terms) + number, return_counts=True)
    text, term = np.divmod(pair, len(terms))
    names = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "text": np.arange(len(batch))})
    groups = names.group_by(["lang", "source"], use_threads=False).aggregate([("text", "list")])
    group = np.empty(len(batch), dtype=np.int64)
    for k, own in enumerate(groups.column("text_list")):
        group[own.values.to_numpy()] = k
    pair, number, documents = np.unique(group[text] * len(terms) + term, return_inverse=True, return_counts=True)
    group, term = np.divmod(pair, len(terms))
    counts = np.bincount(number, count).astype(np.int64)
    return pa.table([groups.column("lang").take(group), terms.take(pa.array(term)), groups.column("source").take(group), counts, documents], schema=POSTING)


def _sum(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "term", "source"]
    added = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
    return added.select(keys + ["count_sum", "documents_sum"]).rename_columns(POSTING.names)


def _packed(run: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, POSTING, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(run, max_chunksize=_MERGED_AT_ONCE)
    return sink.getvalue().to_pybytes()


def _postings(run: bytes) -> Iterator[tuple]:
    """The postings of a run one by one; only a small part of it is unpacked at a time."""
    for part in pa.ipc.open_stream(run):
        yield from zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in part.columns))


def sorted_runs(docs: DataFrame, shards: int) -> DataFrame:
    """Rows of ``shard`` and ``run``: packed postings in order of language, word and source."""

    def spill(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        block = _sum(tables)
        terms = pc.cast(block.column("term").combine_chunks(), pa.binary())
        _, offsets, data = terms.buffers()
        starts = np.frombuffer(offsets, dtype=np.int32)[: len(terms)].astype(np.int64)
        shard = (span_hashes(np.frombuffer(data, dtype=np.uint8), starts) % np.uint64(shards)).astype(np.int32)
        block = block.append_column("shard", pa.array(shard)).sort_by([(name, "ascending") for name in ("shard", "lang", "term", "source")])
        found, firsts = np.unique(block.column("shard").to_numpy(), return_index=True)
        for k, first, end in zip(found, firsts, np.append(firsts[1:], len(block))):
            run = _packed(block.slice(first, end - first).drop_columns("shard"))
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([run], pa.binary())], ["shard", "run"])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for part, texts in slices(batches, limit=SLICE_BYTES):
            found = text_postings(part, texts)
            block, size = [*block, found], size + len(found)
            if size > BLOCK_POSTINGS:
                block = [_sum(block)]
                size = len(block[0])
                if size > BLOCK_POSTINGS // 2:
                    yield from spill(block)
                    block, size = [], 0
        if size:
            yield from spill(block)

    return docs.mapInArrow(index, "shard int, run binary")


def term_frequencies(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang``, ``term``, and the ``sources`` that use it with their ``counts``, for words in enough documents of a language.

    ``docs`` has ``text``, ``lang`` and ``source``, none of them null. There is
    one shard per shuffle partition, so that setting bounds what a task merges.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])

    def merge(runs: pa.Table) -> pa.Table:
        kept = [[], [], [], []]
        postings = heapq.merge(*(_postings(run.as_py()) for run in runs.column("run")))
        for (lang, term), own in groupby(postings, itemgetter(0, 1)):
            counts, documents = {}, 0
            for _, _, source, count, containing in own:
                counts[source] = counts.get(source, 0) + count
                documents += containing
            if documents >= min_documents:
                for column, value in zip(kept, (lang, term, list(counts), list(counts.values()))):
                    column.append(value)
        return pa.table(kept, schema=schema)

    runs = sorted_runs(docs, shards)
    return runs.groupBy("shard").applyInArrow(merge, "lang string, term string, sources array<string>, counts array<long>")


def share(count, total):
    """1 + floor(10**9 * count / total) without leaving 64 bits."""
    parts, rest = 0, count
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        parts = parts * 1000 + whole
    return parts + 1


def distance(p, q):
    """The part of a word in the divergence of two sources that have it with shares ``p`` and ``q``."""
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of one language, and the number of occurrences of its words in each."""

    def __init__(self, terms: int, totals: dict[str, int]):
        self.terms = terms
        self.place = {source: k for k, source in enumerate(sorted(totals))}
        self.names = pa.array(list(self.place), pa.string())
        self.totals = np.array([totals[source] for source in self.place], dtype=np.int64) + PRIOR * terms
        self.total = sum(totals.values()) + PRIOR * terms
        self.unused = share(np.full(len(totals), PRIOR), self.totals) if terms else np.zeros(len(totals), dtype=np.int64)


def _languages(docs: DataFrame, frequencies: DataFrame) -> Broadcast:
    """All languages by name. The result has a row for each pair of sources, so their list is small beside it."""
    terms = {r.lang: r.n for r in frequencies.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    used = frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    found = used.groupBy("lang", F.col("use.sources").alias("source")).agg(F.sum("use.counts").alias("count"))
    totals = {}
    for r in docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").collect():
        totals.setdefault(r.lang, {})[r.source] = r["count"] or 0
    return docs.sparkSession.sparkContext.broadcast({lang: Language(terms.get(lang, 0), own) for lang, own in totals.items()})


_FOUND = "lang string, source string, item string, value long"


def _found(lang: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), source, item, pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def _uses(batches: Iterable[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[tuple]:
    """Per language of a batch: its name and data, terms, and each use's term number, source number and count."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            language, sources = languages[lang], own.column("sources")
            term = np.repeat(np.arange(len(own)), sources.value_lengths().to_numpy())
            source = pc.index_in(sources.flatten(), language.names).to_numpy().astype(np.int64)
            yield lang, language, own.column("term"), term, source, own.column("counts").flatten().to_numpy()


def _pair_corrections(language: Language, term: np.ndarray, source: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What the uses of some words change in the distance of each two sources: the sum of the entries on both sides of the diagonal."""
    size, unused = len(language.names), language.unused
    found = np.zeros((size, size), dtype=np.int64)
    p = share(count + PRIOR, language.totals[source])
    # Words that only one of the two uses: equal counts of a source count once, times their number.
    kinds, times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
    for first in range(0, len(times), max(1, PAIRS_AT_ONCE // size)):
        (own, own_p), n = kinds[:, first : first + max(1, PAIRS_AT_ONCE // size)], times[first : first + max(1, PAIRS_AT_ONCE // size)]
        change = distance(own_p[:, None], unused[None, :]) - distance(unused[own][:, None], unused[None, :])
        np.add.at(found, own, change * n[:, None])
    # Words that both use, which the lines above have counted as if only one did.
    later = np.searchsorted(term, term, side="right") - np.arange(len(term)) - 1
    ends = np.cumsum(later)
    first = 0
    while first < len(term):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS_AT_ONCE, side="right")))
        own = later[first:last]
        a = np.repeat(np.arange(first, last), own)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(own) - own, own)
        i, j = source[a], source[b]
        both = distance(p[a], p[b]) + distance(unused[i], unused[j])
        np.add.at(found, (i, j), both - distance(p[a], unused[j]) - distance(unused[i], p[b]))
        first = last
    return found


def source_distances(docs: DataFrame, frequencies: DataFrame, languages: Broadcast) -> DataFrame:
    """Divergence of each two sources of a language: ``lang``, ``source``, ``item`` (the other source), ``value``."""

    def unused(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, source in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))):
            language = languages.value[lang]
            own = language.place[source]
            others = np.delete(np.arange(len(language.names)), own)
            value = distance(language.unused[own], language.unused[others]) * language.terms if language.terms else np.zeros(len(others), dtype=np.int64)
            yield _found(lang, pa.array([source] * len(others), pa.string()), language.names.take(pa.array(others)), value)

    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, language, _, *uses in _uses(batches, languages.value):
            found = _pair_corrections(language, *uses)
            found += found.T
            np.fill_diagonal(found, 0)
            i, j = np.nonzero(found)
            yield _found(lang, language.names.take(pa.array(i)), language.names.take(pa.array(j)), found[i, j])

    base = docs.select("lang", "source").distinct().mapInArrow(unused, _FOUND)
    return base.unionByName(frequencies.mapInArrow(used, _FOUND)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(frequencies: DataFrame, languages: Broadcast) -> DataFrame:
    """Words with a greater share in a source than in its language, and by how much: columns as in :func:`source_distances`."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, language, terms, term, source, count in _uses(batches, languages.value):
            p = share(count + PRIOR, language.totals[source])
            q = share(np.bincount(term, count).astype(np.int64) + PRIOR, language.total)[term]
            more = np.flatnonzero(p > q)
            yield _found(lang, language.names.take(pa.array(source[more])), terms.take(pa.array(term[more])), distance(p[more], q[more]))

    return frequencies.mapInArrow(compare, _FOUND)


def audit_sources(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty text,
    also as a language or source. Other columns don't matter, and repeated rows
    count as often as they occur. Only words in ``min_documents`` documents of
    a language count. Part ``pair`` ranks all other sources of a source's
    language by distance, part ``term`` its ``top`` words. An empty table has
    no sources and gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    frequencies = stored(term_frequencies(docs, min_documents), "term-frequencies")
    languages = _languages(docs, frequencies)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = ranked(telling_terms(frequencies, languages), "term").where(F.col("rank") <= top)
    return ranked(source_distances(docs, frequencies, languages), "pair").unionByName(terms)
