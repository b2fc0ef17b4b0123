"""The sales fact from two streams, order headers and order lines, that are out of step.

A line that meets its header goes to the fact for good.  A line without one is recorded as
waiting; when the header comes, at whatever time, the record is taken back and the line
goes to the fact with its header.  The headers seen so far and the lines that had to wait are
kept in files beside the fact, which each micro-batch joins with its own rows.  Micro-batches
only add files, each under its own number, and read those of lower numbers, so one that is
repeated after a failure replaces itself.

Headers stay for every order, as a line may be corrected months later.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.plans import star
from lodestar.plans.loads import STAR_DDL

Sources = Mapping[str, DataFrame]

LINE = ("ProductID", "LineTotal", "OrderQty")
HEADER = ("OrderDate", "CustomerID", "SalesPersonID", "TerritoryID")
#: What becomes of a line: in the fact for good, waiting for its header, or no longer waiting.
FINAL, WAITS, MET = "final", "waits", "met"


def _before(spark: SparkSession, folder: str, number: int, like: DataFrame) -> DataFrame:
    """What micro-batches before ``number`` left in ``folder``: rows with the columns of ``like``."""
    if number == 0:
        return spark.createDataFrame([], like.schema)
    kept = ", ".join(f"{c} {kind}" for c, kind in like.dtypes)
    return spark.read.schema(f"{kept}, batch BIGINT").parquet(folder).where(F.col("batch") < number).drop("batch")


def start_waiting_fact(src: Sources, lines: DataFrame, headers: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the facts of the streams ``lines`` (order_detail rows) and ``headers``
    (order_header rows) in ``folder``, from which ``read_waiting_fact`` reads them.

    Copies and corrections of lines are kept.  Should an order have several headers, the
    first to come counts.
    """
    none = F.lit(None)
    rows = lines.select("SalesOrderID", F.struct(*LINE).alias("line"), none.alias("header"))
    rows = rows.unionByName(headers.select("SalesOrderID", none.alias("line"), F.struct(*HEADER).alias("header")))

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        came = batch.where("header IS NOT NULL").groupBy(F.col("SalesOrderID").alias("h_order")).agg(F.min("header").alias("header"))
        fresh = batch.where("line IS NOT NULL").select("SalesOrderID", "line")
        known = _before(spark, f"{folder}/_kept/headers", number, came)
        came.join(known, "h_order", "left_anti").write.mode("overwrite").parquet(f"{folder}/_kept/headers/batch={number}")
        came = spark.read.schema(came.schema).parquet(f"{folder}/_kept/headers/batch={number}")

        same_order = F.col("SalesOrderID") == F.col("h_order")
        change = F.when(F.col("h_order").isNull(), WAITS).otherwise(FINAL)
        matched = fresh.join(known.unionByName(came), same_order, "left").withColumn("change", change).drop("h_order").persist()
        waiting = matched.where(F.col("change") == WAITS).select("SalesOrderID", "line")
        waiting.write.mode("overwrite").parquet(f"{folder}/_kept/lines/batch={number}")
        met = _before(spark, f"{folder}/_kept/lines", number, waiting).join(came, same_order).drop("h_order")
        taken_back = F.struct(F.lit(None).cast(met.schema["header"].dataType).alias("header"), F.lit(MET).alias("change"))
        met = met.select("SalesOrderID", "line", F.inline(F.array(taken_back, F.struct("header", F.lit(FINAL).alias("change")))))

        facts = matched.unionByName(met).select("SalesOrderID", "line.*", "header.*", "change")
        facts = star.fact_of_matched_lines(src, facts, ["change"])
        facts.withColumn("recorded", F.current_timestamp()).write.mode("overwrite").parquet(f"{folder}/batch={number}")
        matched.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_waiting_fact(spark: SparkSession, folder: str, patience: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """The facts so far.  Lines still without a header are among them, with the values of
    lines that have none, once they have waited for ``patience``."""
    rows = spark.read.schema(f"{STAR_DDL['fact_sales']}, change STRING, recorded TIMESTAMP").parquet(folder)
    due = (F.col("change") == MET) | (F.col("recorded") <= F.current_timestamp() - F.expr(f"INTERVAL {int(patience.total_seconds())} SECONDS"))
    waits = rows.where((F.col("change") != FINAL) & due).groupBy(*star.FACT_COLUMNS)
    left = waits.agg(F.sum(F.when(F.col("change") == WAITS, 1).otherwise(-1)).alias("n")).where("n > 0")
    shown = left.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n"))))
    return rows.where(F.col("change") == FINAL).select(*star.FACT_COLUMNS).unionByName(shown.drop("n"))
