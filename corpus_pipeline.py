"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of input tables) and returns what the
next one works on, written to and read from Parquet in between. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm import toxicity
from spanscope.llm.decontamination import find_benchmark_items
from spanscope.llm.jaccard_join import jaccard_components
from spanscope.llm.packing import pack_documents
from spanscope.llm.passages import remove_repeated_passages
from spanscope.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't reject as toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = toxicity.score(docs, model).where(F.col("score") >= toxicity.REJECTED)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group linked by at least 80 % equal five-word shingles."""
    others = jaccard_components(docs, words=5, percent=80).where("component_id <> doc_id")
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without what earlier ones have; those with nothing else go."""
    kept = remove_repeated_passages(docs).where(~((F.size("removed") > 0) & ~F.col("text").rlike(r"\S")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of 2,048-token sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
