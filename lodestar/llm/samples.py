"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, features: Column, max_rows: int, *, id_col: str = "doc_id"
) -> DataFrame:
    """(label, features) of at most ``max_rows`` labelled documents, one per id.

    The ids are those whose hash is smallest, so the sample is random but always the
    same.  Labels other than 0 and 1 and ids without a document are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label).cast("double").alias("__label")
    )
    known = known.groupBy("__id").agg(F.max("__label").alias("__label")).orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
    found = docs.join(F.broadcast(known), F.col(id_col) == F.col("__id"))  # at most max_rows
    found = found.select("__id", F.col("__label").alias("label"), features.alias("features"))
    return found.dropDuplicates(["__id"]).drop("__id")
