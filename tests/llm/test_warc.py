"""Archives written and read back, and readable record by record. Pages are made up for the tests."""

import gzip
import hashlib
import os

from spanscope.llm.warc import read_warc, write_warc

PAGES = [
    (5, "http://a.example/x y", "<p>short</p>"), (2, "http://a.example/", "<p>short</p>"), (9, None, None), (4, "http://b.example/\r\nX: 1", ""),
    (8, "u8", "é" * 60), (3, "u3", "é" * 60), (7, "u7", "é" * 60), (1, "u1", "a\r\n\r\nb" * 40), (6, "u6", "long " * 100_000), (10, "u10", "x" * 99),
    (11, "u11", "x" * 99), (12, "u12", "x" * 100), (13, "u13", "x" * 100),
]


def expected(pages):
    first, rows = {}, []
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        payload = (html or "").encode()
        kept = first.setdefault(payload, page) if len(payload) >= 100 else page
        revisit = kept != page
        rows.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    return rows


def pages_of(spark, rows=PAGES):
    return spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, shard int").repartition(3)


def test_round_trip_and_revisits(spark, tmp_path):
    manifest = write_warc(pages_of(spark), str(tmp_path / "warc"), shard_bytes=300, file_bytes=400)
    found = read_warc(manifest).collect()
    assert sorted(tuple(r)[:5] for r in found) == expected(PAGES)
    html = {page: (text or "").encode() for page, _, text in PAGES}
    assert all(r.payload == html[r.page_id] for r in found if r.record_type == "response")
    assert not [f for f in os.listdir(tmp_path / "warc") if f.endswith(".tmp")]


def test_files_are_the_same_each_time_and_in_order(spark, tmp_path):
    runs = []
    for name in ("one", "two"):
        folder = tmp_path / name
        manifest = write_warc(pages_of(spark), str(folder), shard_bytes=300, file_bytes=400)
        files = sorted(os.listdir(folder))
        assert sorted((os.path.basename(r.file), r.sha256) for r in manifest.collect()) == [(f, hashlib.sha256((folder / f).read_bytes()).hexdigest()) for f in files]
        runs.append([(f, (folder / f).read_bytes()) for f in files])
    assert runs[0] == runs[1] and len(runs[0]) > 3
    text = b"".join(gzip.decompress(content) for _, content in runs[0])
    ids = [int(part.split(b">")[0]) for part in text.split(b"WARC-Record-ID: <urn:page:")[1:]]
    assert ids == sorted(page for page, _, _ in PAGES)
    assert b"\r\nX: 1" not in text


def test_empty_table_and_missing_id(spark, tmp_path):
    assert read_warc(write_warc(pages_of(spark, []), str(tmp_path / "none"))).count() == 0
    assert read_warc(write_warc(pages_of(spark, [(None, "u", "x")]), str(tmp_path / "null"))).count() == 0


def test_repeated_ids_keep_every_payload(spark, tmp_path):
    pages = [(3, "u3", "same " * 40), (7, "a", "same " * 40), (7, "b", "own " * 40), (7, "c", "own " * 40), (3, "d", "same " * 40)]
    found = read_warc(write_warc(pages_of(spark, pages), str(tmp_path / "warc"))).collect()
    kept = sorted((r.page_id, r.payload.decode()[:4] if r.payload else None, r.refers_to) for r in found if r.record_type == "response")
    assert kept == [(3, "same", None), (3, "same", None), (7, "own ", None), (7, "own ", None)]
    assert [(r.page_id, r.refers_to, r.payload_bytes) for r in found if r.record_type == "revisit"] == [(7, 3, 200)]


def test_empty_pages_spread_and_files_roll_by_compressed_size(spark, tmp_path):
    empty = spark.range(1000).selectExpr("id as page_id", "cast(null as string) as url", "'' as html")
    assert write_warc(empty, str(tmp_path / "empty"), shard_bytes=100_000).select("shard").distinct().count() == 6
    texts = spark.range(300).selectExpr("id as page_id", "'u' as url", "concat_ws(' ', transform(sequence(1, 200), x -> hash(id, x))) as html")
    files = write_warc(texts, str(tmp_path / "texts"), file_bytes=50_000).orderBy("file").collect()
    assert {f.shard for f in files} == {0} and len(files) > 5 and all(50_000 <= f.bytes < 56_000 for f in files[:-1])
