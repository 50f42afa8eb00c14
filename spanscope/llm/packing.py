"""Packing of tokenized documents into training sequences of fixed capacity.

Every sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths, as each document attends only to itself). Pieces
are placed longest first into the open sequence that fits best in all three.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.storage import stored
from spanscope.llm.tokens import ENCODED_BYTES, encoder, shared_definition, with_end
from spanscope.llm.words import slices

#: Pieces packed together in one task; each such group leaves about one sequence part empty.
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each kind of free space weighs in the choice of one.

    ``rule`` "norm" takes the sequence with the smallest weighted norm of free
    space after placing the piece; "dot" the one whose free space has the
    largest weighted dot product with the piece's needs.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given lengths of at most ``capacity.tokens``."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits
    if (needs > 1).any():
        raise ValueError("a piece alone exceeds a sequence's capacity")
    free = np.ones((len(lengths), 3))
    names = np.arange(len(lengths))
    opened = count = 0
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = np.minimum.accumulate(needs[order][::-1])[::-1] - 1e-9
    for step, piece in enumerate(order):
        if step % 256 == 0:  # sequences too full for any piece to come are closed
            keep = np.flatnonzero((free[:opened] >= least[step]).all(axis=1))
            free[: len(keep)], names[: len(keep)], opened = free[keep], names[keep], len(keep)
        need = needs[piece]
        left = free[:opened] - need
        fits = np.flatnonzero((left >= -1e-9).all(axis=1))
        if len(fits):
            cost = (left[fits] ** 2) @ weights if capacity.rule == "norm" else -(free[fits] @ (weights * need))
            chosen = fits[int(cost.argmin())]
        else:
            chosen, opened = opened, opened + 1
            free[chosen], names[chosen] = 1.0, count
            count += 1
        free[chosen] -= need
        sequence[piece], offset[piece] = names[chosen], used[names[chosen]]
        used[names[chosen]] += lengths[piece]
    return sequence, offset


def cut_into_pieces(docs: DataFrame, tokenizer: str, most_tokens: int, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), end each text with id 0, and cut those above ``most_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and
    with ``with_ids`` the ``ids`` (little-endian unsigned 32-bit integers).
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        for part, texts in slices(batches, limit=ENCODED_BYTES):
            ids, ranges = with_end(*coder.encode(texts))
            counts = -(-np.diff(ranges) // most_tokens)
            text = np.repeat(np.arange(len(texts)), counts)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = ranges[text] + piece * most_tokens
            end = np.minimum(begin + most_tokens, ranges[text + 1])
            content = ids.astype("<u4")
            blocks = [content[a:b].tobytes() for a, b in zip(begin, end)]
            columns = {
                "doc_id": part.column("doc_id").take(pa.array(text)),
                "piece": piece.astype(np.int32),
                "start": piece * most_tokens,
                "length": end - begin,
                "ids_crc32": pa.array([zlib.crc32(block) for block in blocks], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(blocks, pa.binary())} if with_ids else {}))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), with_ids: bool = False, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into as few sequences as best-fit decreasing finds.

    ``docs`` has ``doc_id`` and ``text``; null texts are empty and take one
    token. Returns the columns of ``cut_into_pieces`` with ``sequence_id`` and
    ``offset``: pieces of a sequence follow each other without a gap. Pieces
    are packed in groups of about ``group_pieces`` drawn by hash, so a task's
    memory doesn't grow with the corpus. Only lengths are packed; ids stay
    where they are written until their place is known.
    """
    pieces = cut_into_pieces(docs, tokenizer, capacity.tokens, with_ids)
    if with_ids:  # document ids may be null or repeated
        pieces = pieces.withColumn("key", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    keyed = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    columns = ["group", "doc_id", "piece", "start", "length", "ids_crc32"] + ["key"] * with_ids

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        sequence = sequence * groups + table.column("group").to_numpy()
        return table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "key long, " * with_ids + "sequence_id long, offset long"
    placed = keyed.select(columns).groupBy("group").applyInArrow(pack, schema)
    if with_ids:
        placed = placed.join(pieces.select("key", "ids"), "key").drop("key")
    return placed
