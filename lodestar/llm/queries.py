"""The corpus operators over a folder of tables: each function takes the session and
the folder that holds ``documents.parquet`` and its companions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.config import scratch_path
from lodestar.llm import alignment, decontaminate, licenses, mixing, personal_data, quality, repetition, sharding, simhash, token_files, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near copies that it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one's ids are."""
    index = token_files.write_tokens(
        table(spark, folder, "documents"),
        scratch_path(spark, "tokens"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=2,
    )
    return token_files.read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which of its items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), span=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and so on for the sources in alphabetical order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.get(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (place - 1) % 3)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of half as many words again."""
    docs = table(spark, folder, "documents")
    return mixing.mix_shares(docs, source_weights(docs), amount=1.5, most=2)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of about equal bytes."""
    docs = table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.hilbert_shards(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts and a digest of what patterns find,
    and all spans with those that context adds."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["found_by"] == "pattern")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is one of the fifth kept back to test classifiers."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    trees = quality.train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(trees)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, folder, "documents")
    machine = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's tokens agree under two tokenizers, and with the links that
    are usual in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.alignments(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = scratch_path(spark, "alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(stored)
    aligned = spark.read.parquet(stored)
    found = aligned.drop("pairs").join(alignment.link_statistics(aligned), "row", "left")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long enough and don't repeat themselves too much."""
    found = table(spark, folder, "documents").select("doc_id", repetition.repetition("text").alias("found"))
    failed = (F.col("found.n_words") < 10) | (100 * F.col("found.n_repeat_words") > 20 * F.col("found.n_words"))
    counts = [f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & repetition.passes("found")).alias("kept"))
