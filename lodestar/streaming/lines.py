"""Order lines arriving as a stream.

* ``fact_stream`` enriches each arriving line into fact rows with stream-static
  joins against the (static) headers, staff and products; ``start_append`` writes
  them to a Parquet folder with a checkpoint, so a restarted query resumes where it
  stopped and the file sink commits every micro-batch exactly once.
* ``start_latest_lines`` keeps a keyed table of the current version of every line;
  ``start_daily_sales`` keeps daily revenue over those current versions and
  rewrites the days touched by each micro-batch, however late a line arrives.
  Both apply each micro-batch as an idempotent merge, so a micro-batch replayed
  after a failure leaves the same result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.plans import star
from lodestar.plans.merges import look_up, merge_newer
from lodestar.sinks.tables import replace_contents
from lodestar.sources.tables import SOURCE_SCHEMAS

Sources = Mapping[str, DataFrame]
MONEY = "decimal(38,6)"


def fact_stream(src: Sources, lines: DataFrame) -> DataFrame:
    """Fact rows for a stream of ``order_detail`` rows (copies, corrections and the
    history fan-out kept, exactly as ``fact_sales``)."""
    return star.fact_sales_from_lines(src, lines)


def start_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, checkpointing progress."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(path)


class _Versions:
    """Publishes new contents of one table, batch after batch, and drops the versions that
    it made itself once two newer ones are published."""

    def __init__(self, table: str) -> None:
        self.table, self.made = table, []

    def publish(self, df: DataFrame) -> None:
        self.made.append(replace_contents(df.sparkSession, self.table, df))
        if len(self.made) > 2:
            df.sparkSession.sql(f"DROP TABLE {self.made.pop(0)}")


def start_latest_lines(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` (one row per SalesOrderDetailID) at the latest version of every
    line seen; an older version arriving later never replaces a newer one."""
    versions = _Versions(table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = merge_newer(spark.table(table), batch, "SalesOrderDetailID", "ModifiedDate")
        versions.publish(merged)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_sales(current_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per order day over current lines with a header."""
    h = headers.select(F.col("SalesOrderID").alias("h_order"), F.to_date("OrderDate").alias("order_day"))
    joined = current_lines.join(h, F.col("SalesOrderID") == F.col("h_order"), "inner")
    return joined.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQty").cast("bigint").alias("quantity"),
        F.sum("LineTotal").cast(MONEY).alias("revenue"),
    )


def start_daily_sales(
    lines: DataFrame,
    headers: DataFrame,
    lines_table: str,
    daily_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``daily_table`` (order_day, lines, quantity, revenue) current.

    Each micro-batch first merges into the current-lines table, then recomputes only
    the days of the orders it touched, from the current lines of those days.  If a
    correction moves a line to another order, the old order's day is touched as well.
    """
    line_versions, day_versions = _Versions(lines_table), _Versions(daily_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.table(lines_table)
        met = look_up(before, batch, "SalesOrderDetailID", "ModifiedDate", "SalesOrderID")  # before the lines change
        line_versions.publish(merge_newer(before, batch, "SalesOrderDetailID", "ModifiedDate", met))
        orders = met.select("SalesOrderID").union(batch.select("SalesOrderID")).distinct()
        h = headers.select(F.col("SalesOrderID").alias("h_order"), F.to_date("OrderDate").alias("t_day"))
        # One row per calendar day at most, so it can always be broadcast.
        touched = F.broadcast(orders.join(h, F.col("SalesOrderID") == F.col("h_order")).select("t_day").distinct().checkpoint())
        theirs = headers.join(touched, F.to_date("OrderDate") == F.col("t_day"), "left_semi")
        fresh = daily_sales(spark.table(lines_table), theirs)
        kept = spark.table(daily_table).join(touched, F.col("order_day") == F.col("t_day"), "left_anti")
        day_versions.publish(kept.unionByName(fresh))

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream(spark: SparkSession, table: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Rows of a source table arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return read_stream(spark, "order_detail", folder, files_per_batch)
