"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one set. Two similar sets share
some of the rarest shingles of each, so sets meet in groups by those shingles;
one group stands for all lists of a family of near copies. Within a group the join uses the relations between sets: index lists
are ordered by set size and read only within the sizes that can match, and the
answer for a set that is similar to an answered one is derived from that
answer instead of the index wherever the difference of the two sets proves
that nothing else can match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.components import connected_components
from spanscope.llm.storage import stored
from spanscope.llm.totals import SCHEMA, add_up, partial
from spanscope.llm.words import Texts, mix, shingle_sets, slices

SKETCH_BITS = 20
GROUP_SHINGLES = 2_000_000


def _in_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold a shingle of each of 2**SKETCH_BITS hash buckets.

    Covers all documents in a table of fixed size (8 MB), which only orders
    shingles by rarity: the join is exact whatever the counts are.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for _, texts in slices(batches):
            sets = list(shingle_sets(texts, words))
            total += np.bincount(_in_bucket(np.concatenate(sets)), minlength=len(total))
        if total.any():
            yield partial(total)

    found = add_up(docs.select("text").mapInArrow(count, SCHEMA))
    return found[0] if found else np.zeros(1 << SKETCH_BITS, dtype=np.int64)


def needed_overlap(size: int, percent: int) -> int:
    """Fewest shingles that a set of ``size`` shares with any set similar to it."""
    return -(-percent * size // 100)


def needed_probes(size: int, percent: int) -> int:
    """How many of the rarest shingles two similar sets of at least ``size`` surely share.

    Each set probes with as many more shingles as this asks for. Asking for
    several keeps out texts that share a phrase by chance.
    """
    return max(1, (size - needed_overlap(size, percent)) // 2)


def _described(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Set size, digest and rarest shingles of each document."""
    frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for part, texts in slices(batches):
            sizes, digests, rarest, centrality, needed = [], [], [], [], []
            for own in shingle_sets(texts, words):
                common = counts[_in_bucket(own)]
                smallest = needed_overlap(len(own), percent)
                probes = len(own) - smallest + needed_probes(len(own), percent) if percent * (len(own) + 1) <= 100 * len(own) else 0
                first = np.lexsort((own, common))[:probes]
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                rarest.append(own[first].view(np.int64))
                centrality.append(int(common[first].mean()) if probes else 0)
                needed.append(needed_probes(smallest, percent))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "rarest": pa.array(rarest, pa.list_(pa.int64())),
                    "centrality": pa.array(centrality, pa.int64()),
                    "needed": pa.array(needed, pa.int64()),
                }
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, rarest array<long>, centrality long, needed long")


def _candidates(sets: DataFrame) -> DataFrame:
    """The sets that share as many of their rarest shingles with others as a similar set would.

    The second look counts only what the sets left by the first one share.
    """
    for _ in range(2):
        probes = sets.select("doc_id", F.explode("rarest").alias("shingle"))
        lists = probes.groupBy("shingle").count().where("count > 1").select("shingle")
        shared = stored(probes.join(lists, "shingle").groupBy("doc_id").agg(F.count("*").alias("shared")), "shared-shingles")
        sets = stored(sets.join(shared, "doc_id").where("shared >= needed").drop("shared"), "candidate-sets")
    return sets


def _groups(sets: DataFrame) -> DataFrame:
    """Group numbers such that similar sets share at least one group.

    All sets that hold one rare shingle get the group named by the most central
    of them, so the many lists of a family of near copies become one group.
    """
    named = F.shiftleft(F.least("centrality", F.lit((1 << 30) - 1)), 33) + F.shiftrightunsigned(F.xxhash64("doc_id"), 31)
    probes = sets.select("doc_id", "n_shingles", named.alias("name"), F.explode("rarest").alias("shingle"))
    lists = probes.groupBy("shingle").agg(F.count("*").alias("sets"), F.max("name").alias("family")).where("sets > 1")
    return probes.join(lists, "shingle").select("family", "doc_id", "n_shingles", (F.col("name") == F.col("family")).alias("central")).distinct()


class _Forest:
    """Disjoint sets over 0..n-1 whose root is the smallest member."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, members: np.ndarray) -> None:
        labels = np.unique(self.label[members])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component label of each set under links of at least ``percent`` Jaccard similarity.

    The sets must be sorted by size. Each index entry is (shingle, set number),
    so the part of a list that holds sets of matching size is found by two
    binary searches and the rest is skipped.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    known, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    index = np.sort(numbered * count + np.repeat(np.arange(count), sizes))
    tokens = np.split(numbered, np.cumsum(sizes)[:-1])
    forest, answered = _Forest(count), np.zeros(count, dtype=bool)

    def window(size: int) -> tuple[int, int]:
        return int(np.searchsorted(sizes, needed_overlap(size, percent))), int(np.searchsorted(sizes, 100 * size // percent, side="right"))

    def overlaps(one: int) -> np.ndarray:
        low, high = window(sizes[one])
        first = np.searchsorted(index, tokens[one] * count + low)
        length = np.searchsorted(index, tokens[one] * count + high) - first
        places = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
        return np.bincount(index[places] % count, minlength=count)

    def linked(shared: np.ndarray, size: int) -> np.ndarray:
        return (shared > 0) & (100 * shared >= percent * (sizes + size - shared))

    for start in range(count - 1, -1, -1):
        if answered[start]:
            continue
        shared = overlaps(start)
        low, high = window(sizes[start])
        near = np.flatnonzero(linked(shared, sizes[start]))
        forest.join(near)
        answered[start] = True
        for other in near[~answered[near]]:
            # `other` shares with any set at most what `start` shares with it and what `other` has beyond `start`.
            most = np.minimum(sizes, sizes[other])
            most[low:high] = np.minimum(most[low:high], shared[low:high] + sizes[other] - shared[other])
            if (linked(most, sizes[other]) & (forest.label != forest.label[other])).any():
                forest.join(np.flatnonzero(linked(overlaps(other), sizes[other])))
            answered[other] = True
    return forest.label


def _local_joins(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Join the sets of each (family, block) and name the smallest document of every set's component."""

    def join(table: pa.Table) -> pa.Table:
        sets = [own for _, texts in slices(table.to_batches()) for own in shingle_sets(texts, words)]
        order = np.argsort([len(s) for s in sets], kind="stable")
        table = table.drop_columns("text").take(order)
        label = similar_sets([sets[k] for k in order], percent)
        ids = table.column("doc_id").to_numpy()
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        central = np.isin(label, label[table.column("central").to_numpy()])
        return table.append_column("leader", pa.array(least[label])).append_column("near_centre", pa.array(central))

    text = docs.select("doc_id", "text")
    schema = "doc_id long, family long, blocks long, central boolean, block long, weight long, leader long, near_centre boolean"
    columns = ["doc_id", "family", "blocks", "central", "block", "weight", "text"]
    return members.join(text, "doc_id").select(columns).groupBy("family", "block").applyInArrow(join, schema)


def _blocks_of(weight: str, limit: int):
    return F.ceil(F.sum(weight) / F.lit(limit)).cast("long")


def _links(groups: DataFrame, docs: DataFrame, words: int, percent: int, limit: int) -> DataFrame:
    """Links (high, low) that connect all similar sets within each group.

    A group above ``limit`` is dealt into blocks that all hold its central set.
    Sets that their block connects with the central set are connected across
    blocks as well; only the others still have to meet the other blocks.
    """
    groups = groups.withColumn("weight", F.col("n_shingles") + 500)
    sizes = groups.groupBy("family").agg(_blocks_of("weight", limit).alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    members = groups.join(sizes.drop("sets"), "family")
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = members.withColumn("block", F.explode(F.when(F.col("central"), every_block).otherwise(own_block)))
    found = stored(_local_joins(dealt, docs, words, percent), "near-sets")
    links = found.select(F.col("doc_id").alias("high"), F.col("leader").alias("low"))

    apart = found.where("blocks > 1 and not near_centre").select("family", "doc_id", "blocks", "weight")
    if apart.take(1):
        chunks = apart.groupBy("family").agg(_blocks_of("weight", limit).alias("chunks"))
        every_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
        own_chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks"))
        columns = ["family", "doc_id", "blocks", "weight", "central", "cell", "chunks"]
        settled = found.drop("leader", "near_centre").join(chunks, "family").withColumn("chunk", every_chunk)
        guests = apart.join(chunks, "family").withColumns({"central": F.lit(False), "chunk": own_chunk}).withColumn("block", F.explode(every_block))
        cells = settled.unionByName(guests).withColumn("cell", F.col("block") * F.col("chunks") + F.col("chunk")).select(columns)
        cells = cells.drop("chunks").withColumnRenamed("cell", "block").distinct()
        across = _local_joins(cells, docs, words, percent)
        links = links.unionByName(across.select(F.col("doc_id").alias("high"), F.col("leader").alias("low")))
    return links


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Two
    documents link when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100, compared in integers. A
    text with fewer words is one shingle; a null, empty or blank text has none
    and links with nothing. Returns one row per input row with ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest document reachable by
    links. Rows that repeat an id share a component; rows without an id are
    left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sets = stored(_described(docs, words, percent, shingle_frequencies(docs, words)), "shingle-sets")
    firsts = stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    distinct = stored(sets.join(firsts, (sets.digest == firsts.digest) & (sets.doc_id == firsts["first"]), "left_semi").drop("digest"), "representatives")
    components = connected_components(_links(_groups(_candidates(distinct)), docs, words, percent, group_shingles))
    named = firsts.join(components, firsts["first"] == components.node, "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sets.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
