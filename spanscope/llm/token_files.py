"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank in frequency order, so that the most frequent
256 take one byte and nearly all others two. A file is a sequence of frames:

    count of texts, count of ids      two unsigned 32-bit integers
    ids of each text                  unsigned 32-bit integers
    control bytes                     two bits per id: its number of bytes less one
    data bytes                        the ranks, low byte first

All integers are little-endian. ``ids.bin`` beside the files lists the id of
every rank as unsigned 32-bit integers. Files, frames and texts are in
ascending order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.files import committed, split_uri
from spanscope.llm.storage import stored
from spanscope.llm.tokens import ENCODED_BYTES, encoder, forget_encoders, shared_definition, with_end
from spanscope.llm.totals import SCHEMA, add_up, partial
from spanscope.llm.words import slices

FILE_TOKENS = 4_000_000
#: Ids in a frame. Packing and unpacking one takes about a hundred bytes per id.
FRAME_TOKENS = 1 << 17

#: The four lengths that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative integers below 2**32."""
    ranks = ranks.astype(np.int64)
    length = 1 + (ranks >> 8 > 0) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    begin = np.cumsum(length) - length
    data = np.empty(int(length.sum()), dtype=np.uint8)
    for k in range(4):
        longer = length > k
        data[begin[longer] + k] = ranks[longer] >> 8 * k & 255
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = length - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1).astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: np.ndarray, count: int, rest: np.ndarray) -> tuple[np.ndarray, int]:
    """The ``count`` integers whose data bytes begin ``rest``, and how many bytes they take."""
    length = _LENGTHS[control].ravel()[:count]
    begin = np.cumsum(length) - length
    values = np.zeros(count, dtype=np.int64)
    for k in range(4):
        longer = length > k
        values[longer] |= rest[begin[longer] + k].astype(np.int64) << 8 * k
    return values, int(length.sum())


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Rows of Arrow values, which share the memory of their batch."""
    for batch in batches:
        for k in range(len(batch)):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _tokenized(docs: DataFrame, tokenizer: str, file_tokens: int) -> DataFrame:
    """One row per future file: texts' ids in order of document id, with how often each id occurs.

    Range partitioning puts the documents in order across tasks; a task cuts
    its share into files and holds no more than one of them.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, partition, part = encoder(definition.value), TaskContext.get().partitionId(), 0
        vocabulary = coder.tokenizer.get_vocab_size()
        documents, lengths, ids, counts = [], [], [], np.zeros(vocabulary, dtype=np.int64)

        def row() -> pa.RecordBatch:
            row = {"partition": [partition], "part": [part], "documents": [np.concatenate(documents).tobytes()]}
            row |= {"lengths": [np.concatenate(lengths).astype(np.uint32).tobytes()], "ids": [b"".join(ids)], "counts": [counts.tobytes()]}
            return pa.RecordBatch.from_pydict(row, schema=pa.schema([("partition", pa.int32()), ("part", pa.int32())] + [(k, pa.binary()) for k in list(row)[2:]]))

        kind, size = np.uint16 if vocabulary <= 1 << 16 else np.uint32, 0
        for batch, texts in slices(batches, limit=ENCODED_BYTES):
            own, ranges = with_end(*coder.encode(texts))
            documents.append(batch.column("doc_id").to_numpy())
            lengths.append(np.diff(ranges))
            ids.append(own.astype(kind).tobytes())
            counts += np.bincount(own, minlength=vocabulary)
            size += len(own)
            if size >= file_tokens:
                yield row()
                part, size = part + 1, 0
                documents, lengths, ids, counts = [], [], [], np.zeros(vocabulary, dtype=np.int64)
        if documents:
            yield row()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(encode, "partition int, part int, documents binary, lengths binary, ids binary, counts binary"), "token-ids")


def _frequencies(tokenized: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for counts in (counts for batch in batches for counts in batch.column("counts")):
            total = total + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        if isinstance(total, np.ndarray):
            yield partial(total)

    found = add_up(tokenized.select("counts").mapInArrow(add, SCHEMA))
    return found[0] if found else np.zeros(1, dtype=np.int64)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to a new folder that all executors share.

    ``tokenizer`` is the path of a definition for the tokenizers library. Every
    text gets id 0 at its end; null counts as empty. Rows that repeat an id are
    all written; rows without one are left out. Returns the manifest, one row
    per file: ``file``, ``documents`` (their ids as 64-bit integers),
    ``tokens``, and ``start``, the number of ids in all files before it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    tokenized = _tokenized(docs, tokenizer, file_tokens)
    by_rank = np.argsort(-_frequencies(tokenized), kind="stable")
    rank = np.argsort(by_rank)
    with committed(f"{folder}/ids.bin") as out:
        out.write(by_rank.astype("<u4").tobytes())
    kind = np.uint16 if len(rank) <= 1 << 16 else np.uint32

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for row in _rows(batches):
            file = f"{folder}/part-{row['partition'].as_py():06d}-{row['part'].as_py():06d}.tokens"
            lengths, ids = np.frombuffer(row["lengths"].as_buffer(), dtype="<u4"), np.frombuffer(row["ids"].as_buffer(), dtype=kind)
            ends = np.cumsum(lengths, dtype=np.int64)
            with committed(file) as out:
                first = 0
                while first < len(lengths):
                    begin = ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, begin + FRAME_TOKENS, side="right")))
                    control, data = pack(rank[ids[begin : ends[last - 1]]])
                    out.write(np.array([last - first, ends[last - 1] - begin], dtype="<u4").tobytes())
                    out.write(lengths[first:last].tobytes())
                    out.write(control)
                    out.write(data)
                    first = last
            manifest = {"file": [file], **{c: pa.array([row[c].as_py()], row[c].type) for c in ("partition", "part", "documents")}, "tokens": [len(ids)]}
            yield pa.RecordBatch.from_pydict(manifest, schema=pa.schema([("file", pa.string()), ("partition", pa.int32()), ("part", pa.int32()), ("documents", pa.binary()), ("tokens", pa.int64())]))

    columns = ["partition", "part", "documents", "lengths", "ids"]
    written = stored(tokenized.select(columns).mapInArrow(write, "file string, partition int, part int, documents binary, tokens long"), "token-manifest")
    order = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("file", "partition", "part", "tokens").withColumn("start", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    return written.join(starts.select("file", "start"), "file").select("file", "documents", "tokens", "start")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Decode the files of a manifest: ``doc_id``, ``start``, ``ids`` (little-endian unsigned 32-bit) per text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        system, root = split_uri(folder)
        with system.open_input_stream(f"{root}/ids.bin", compression=None) as source:
            by_rank = np.frombuffer(source.read(), dtype="<u4")
        for row in _rows(batches):
            documents, start = np.frombuffer(row["documents"].as_buffer(), dtype=np.int64), row["start"].as_py()
            with system.open_input_file(split_uri(row["file"].as_py())[1]) as source:
                content = np.frombuffer(source.read(), dtype=np.uint8)
            at = 0
            while at < len(content):
                texts, count = content[at : at + 8].view("<u4").tolist()
                lengths = np.frombuffer(content, dtype="<u4", count=texts, offset=at + 8)
                at += 8 + 4 * texts
                control = content[at : at + -(-count // 4)]
                ranks, used = unpack(control, count, content[at + len(control) :])
                at += len(control) + used
                ids, ends = by_rank[ranks], np.cumsum(lengths, dtype=np.int64)
                found = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_pydict({"doc_id": documents[:texts], "start": start + ends - lengths, "ids": pa.array(found, pa.binary())})
                documents, start = documents[texts:], start + count

    tasks = max(1, 4 * manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def checksum(ids: bytes) -> int:
    """Unsigned CRC-32 of encoded ids."""
    return zlib.crc32(ids)
