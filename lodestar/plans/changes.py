"""What a refresh changed: the rows that each table gained and lost, for stores that
follow the warehouse and for review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_DDL = "table_name STRING, rows_before BIGINT, rows_after BIGINT, rows_added BIGINT, rows_removed BIGINT"


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows to add to ``before`` and to remove from it to get ``after``, told apart by
    ``change`` ('added' or 'removed').

    Rows are equal when all columns are, NULL equalling NULL.  A row that occurs several
    times counts as often.  Equal rows are counted before they are shuffled.
    """
    both = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    counted = both.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change <> 0")
    return counted.select(
        *before.columns,
        F.explode(F.array_repeat(F.when(F.col("change") > 0, "added").otherwise("removed"), F.abs("change").cast("int"))).alias("change"),
    )


def write_change_feed(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table's changes to ``<folder>/<table>`` and return their numbers."""
    rows = []
    for name, now in after.items():
        table_changes(before[name], now).write.parquet(f"{folder}/{name}")
        counts = dict(spark.read.parquet(f"{folder}/{name}").groupBy("change").count().collect())
        rows.append((name, before[name].count(), now.count(), counts.get("added", 0), counts.get("removed", 0)))
    return spark.createDataFrame(rows, CHANGE_DDL)
