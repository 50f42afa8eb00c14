"""Web pages as WARC archives: a deterministic, sharded writer and a reader.

Records lie in ascending order of page id across all files. Shards are cut by
size in that order, so the same pages give the same files whatever
the cluster. Headers and digests are made anew from the payloads, and a page
whose payload an earlier page already has becomes a revisit of that page.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.files import committed, split_uri
from spanscope.llm.storage import stored

#: Uncompressed size of a shard, several files' worth.
SHARD_BYTES = 128 << 20
#: Compressed size from which a file is full.
FILE_BYTES = 16 << 20
#: What a record takes beside its payload.
RECORD_BYTES = 512
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard long, records long, bytes long, sha256 string"


def _record(kind: str, name: str, date: str, block: bytes, fields: dict[str, str]) -> bytes:
    """One compressed record; each is a gzip member of its own, so readers can start at any."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date} | fields
    head |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit of the page ``first`` that has the same."""
    address = quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Target-URI": address, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    if first is None:
        return _record("response", f"urn:page:{page}", date, http + payload, fields)
    return _record("revisit", f"urn:page:{page}", date, http, fields | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"})


def _sharded(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Shard of each page by the size of all pages before it.

    Only ids and sizes are sorted: within range partitions first, which are
    then shifted by the totals of those before them.
    """
    ordered = stored(pages.withColumn("size", F.col("payload_bytes") + RECORD_BYTES).repartitionByRange("page_id").withColumn("range", F.spark_partition_id()), "page-order")
    totals = ordered.groupBy("range").agg(F.sum("size").alias("total"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("range").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    position = F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("shift")
    return ordered.join(shifts, "range").withColumn("shard", F.floor(position / F.lit(shard_bytes))).drop("range", "shift", "size")


def write_warc(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder that all executors share.

    Null html is an empty payload, a null url a URN of the page; rows without
    an id are left out. Of pages with equal payloads of at least 100 bytes the
    one with the smallest id keeps the payload; rows that repeat an id are all
    written, and also keep the payload if that id is the smallest. Tasks
    write their shards as a stream and hold one file at a time: a shard is split
    into files of about ``file_bytes`` compressed bytes. Files appear under their
    names only when complete; the returned manifest, stored last, lists those
    that count, with their sizes and checksums.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.where("page_id is not null").withColumn("digest", F.sha2("payload", 256))
    measured = pages.select("page_id", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    placed = stored(_sharded(measured, shard_bytes), "page-shards")
    shared = placed.where(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    revisits = placed.join(shared.where("pages > 1"), "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    bounds = placed.groupBy("shard").agg(F.min("page_id").alias("least")).orderBy("shard").collect()
    shards = pages.sparkSession.sparkContext.broadcast(tuple(np.array([b[c] for b in bounds], dtype=np.int64) for c in ("least", "shard")))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, names = shards.value
        for batch in batches:
            place = np.searchsorted(least, batch.column("page_id").to_numpy(), side="right") - 1
            yield batch.append_column("shard", pa.array(names[place]))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, records, size, known = None, 0, [], 0, None

        def close() -> pa.RecordBatch:
            name = f"pages-{shard:08d}-{part:05d}.warc.gz"
            info = _record("warcinfo", f"urn:file:{name}", date, b"format: WARC File Format 1.1\r\n", {"WARC-Filename": name, "Content-Type": "application/warc-fields"})
            content = b"".join([info, *records])
            with committed(f"{folder}/{name}") as out:
                out.write(content)
            row = {"file": f"{folder}/{name}", "shard": shard, "records": len(records), "bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for k in range(len(batch)):
                own, page, digest, first, url, payload = (batch.column(c)[k].as_py() for c in ("shard", "page_id", "digest", "first", "url", "payload"))
                if payload is None:  # tells which page has the payload of the rows that follow
                    known = (page, digest, first)
                    continue
                if records and (own != shard or size >= file_bytes):
                    yield close()
                    records, size = [], 0
                    part += 1
                shard, part = own, part if own == shard else 0
                records.append(page_record(page, url, payload, digest, known[2] if known and known[:2] == (page, digest) else None, date))
                size += len(records[-1])
        if records:
            yield close()

    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first")
    rows = pages.withColumn("first", F.lit(None).cast("long")).unionByName(notes)
    dealt = rows.mapInArrow(deal, "page_id long, url string, payload binary, digest string, first long, shard long")
    ordered = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("first").asc_nulls_last(), "url")
    return stored(ordered.mapInArrow(write, MANIFEST), "warc-manifest")


def records_of(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open, compressed archive, one member at a time."""
    rest, unpacker, content = b"", zlib.decompressobj(31), []
    while rest or (rest := source.read(1 << 20)):
        content.append(unpacker.decompress(rest))
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, block = b"".join(content).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]
            unpacker, content = zlib.decompressobj(31), []


def read_warc(manifest: DataFrame) -> DataFrame:
    """The page records of a manifest's files.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``url`` and ``payload`` (null for
    revisits). Digests of stored payloads are computed, not copied.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for file in (file.as_py() for batch in batches for file in batch.column("file")):
            system, path = split_uri(file)
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as source:
                for fields, block in records_of(source):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        [
                            int(fields["WARC-Record-ID"][10:-1]),
                            int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            fields["WARC-Type"],
                            int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
                            fields["WARC-Target-URI"],
                            None if revisit else payload,
                        ]
                    )
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    tasks = max(1, 4 * manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, schema)
