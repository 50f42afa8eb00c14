"""One function per corpus job, taking (spark, folder of input tables)."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm import divergence, language, licences, quality, toxicity, whitening
from spanscope.llm.decontamination import find_benchmark_items
from spanscope.llm.jaccard_join import jaccard_components
from spanscope.llm.packing import pack_documents
from spanscope.llm.passages import remove_repeated_passages
from spanscope.llm.storage import stored
from spanscope.llm.token_files import checksum, read_token_files, write_token_files
from spanscope.llm.warc import read_warc, write_warc
from spanscope.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """One third of the documents, by checksum of their id: models never learn from these."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % equal three-word shingles."""
    return jaccard_components(_table(spark, folder, "documents"), words=3, percent=90)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models learned from the documents not held out."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "bits", "accepted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labelled documents not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    found = toxicity.score(docs, toxicity.train(docs, labels.where(~_held_out())))
    rejected = (F.col("score") >= toxicity.REJECTED).cast("int").alias("predicted")
    return found.select("doc_id", _held_out().alias("held_out"), "score", rejected, "offending")


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files, as read back from them."""
    target = fresh_path(spark, "tokens")
    manifest = write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), target)

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            lengths, sums = [len(x) // 4 for x in ids], [checksum(x) for x in ids]
            columns = [batch.column("doc_id"), batch.column("start"), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(manifest, target).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of benchmark items in the documents, with up to 5 % of their characters edited."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    manifest = write_warc(_table(spark, folder, "pages"), fresh_path(spark, "warc"))
    return read_warc(manifest).drop("url", "payload")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def find_licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with the licence family of each."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, *licences.train(docs))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in eight uncorrelated components, one row per component.

    Entries are taken in whole 1,024ths. ``deviation`` is the squared distance
    from the mean times the square of ``n``, a whole number;
    ``identity_error`` tells how far the result's covariance is from the identity.
    """
    table = whitening.usable(_table(spark, folder, "embeddings"), "embedding", limit=2.0**40)
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = stored(table.select("vec_id", entries.alias("vector")), "vectors")
    found = whitening.fit(vectors, "vector", components=8)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], columns)
    n, total = found.moments.count, F.array(*[F.lit(int(s)) for s in found.moments.total])
    distances = F.zip_with("vector", total, lambda x, s: (x * n - s) * (x * n - s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, x: total + x)
    done = stored(whitening.whiten(vectors, "vector", found).select("vec_id", deviation.alias("deviation"), "whitened"), "whitened")
    error = float(np.abs(whitening.moments(done, "whitened").covariance - np.eye(len(found.values))).max(initial=0))
    explained = F.array(*[F.lit(float(share)) for share in found.explained])
    rows = done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words set them apart."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learned from the labelled documents not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    found = quality.score(docs, quality.train(docs, labels.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
