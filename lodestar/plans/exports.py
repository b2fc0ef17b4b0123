"""The sales fact as a Parquet folder partitioned by order year and month.

Downstream engines prune by the ``order_year=YYYY/order_month=M`` folders; facts
without an order date land in the NULL partition.  Rows are rebalanced by month before
the write: Spark splits a large month over as many tasks as its size asks for, and
keeps a small one in one file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans import star
from lodestar.plans.loads import STAR_DDL

Sources = Mapping[str, DataFrame]

EXPORT_SCHEMA = STAR_DDL["fact_sales"] + ", order_year INT, order_month INT"


def with_month_keys(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_year", F.year("order_date").cast("int")).withColumn(
        "order_month", F.month("order_date").cast("int")
    )


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Write fact rows to ``path`` partitioned by year and month, replacing the folder."""
    with_month_keys(fact).hint("rebalance", "order_year", "order_month").write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path)


def read_fact_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def export_fact_by_month(spark: SparkSession, src: Sources, path: str) -> DataFrame:
    """Write the sales fact to ``path`` by order month and return the folder read back."""
    write_fact_by_month(star.fact_sales(src), path)
    return read_fact_by_month(spark, path)


def overwrite_changed_months(
    spark: SparkSession,
    src: Sources,
    changed_lines: DataFrame,
    path: str,
) -> DataFrame:
    """Rewrite only the month partitions that received new or changed order lines.

    ``src["order_detail"]`` holds all lines (old and new); ``changed_lines`` the new
    batch.  A month is touched when a changed line's header falls in it (lines
    without a header touch the NULL month).  Facts of touched months are recomputed
    from all their lines and replace those partitions (dynamic partition overwrite);
    other month folders keep their files.  Rerunning the same batch rewrites the
    same partitions with the same rows.
    """
    header_month = src["order_header"].select(
        F.col("SalesOrderID").alias("h_order"),
        F.year("OrderDate").cast("int").alias("h_year"),
        F.month("OrderDate").cast("int").alias("h_month"),
    )
    touched = (
        changed_lines.select(F.col("SalesOrderID").alias("c_order"))
        .join(header_month, F.col("c_order") == F.col("h_order"), "left")
        .select(F.col("h_year").alias("t_year"), F.col("h_month").alias("t_month"))
        .distinct()
    )
    touched = touched.checkpoint()

    def in_touched(rows: DataFrame, year: str, month: str) -> DataFrame:
        """Months are few (one row each), so they are broadcast."""
        same = F.col(year).eqNullSafe(F.col("t_year")) & F.col(month).eqNullSafe(F.col("t_month"))
        return rows.join(F.broadcast(touched), same, "left_semi")

    # Only lines of orders in these months become facts again.
    of_order = F.col("SalesOrderID") == F.col("h_order")
    lines = src["order_detail"].join(in_touched(header_month, "h_year", "h_month"), of_order, "left_semi")
    if not touched.where("t_month IS NULL").isEmpty():
        lines = lines.unionByName(src["order_detail"].join(header_month, of_order, "left_anti"))
    redo = in_touched(with_month_keys(star.fact_sales_from_lines(src, lines)), "order_year", "order_month")
    (
        redo.hint("rebalance", "order_year", "order_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_year", "order_month")
        .parquet(path)
    )
    return read_fact_by_month(spark, path)
