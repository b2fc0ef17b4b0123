"""Prepares a table of documents for training a language model, stage by stage.

``run`` reads ``documents`` from a folder of tables and applies the stages in order.
Each stage's result is written as Parquet below the session's shared checkpoint folder
and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.config import scratch_path
from lodestar.llm import decontaminate, mixing, quality, sharding, simhash
from lodestar.llm.queries import held_out, source_weights, table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier, trained on the labelled ones, rejects."""
    labelled = table(spark, sf_dir, "documents")
    trees = quality.train(labelled, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality.score(trees)("text") >= 0.3)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark"), span=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as the sources' target weights ask."""
    return mixing.mixed_documents(docs, source_weights(docs), amount=1.5, most=2)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives each document its shard and its place there."""
    return sharding.hilbert_shards(docs, 16)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their shards."""
    folder = scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
