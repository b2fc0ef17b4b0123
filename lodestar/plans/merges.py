"""Incremental maintenance: keyed upserts of order lines, a line-versioned fact kept
current from a watermark, and the customer dimension merged instead of reloaded.

Parquet tables cannot update rows in place, so each merge computes the new contents,
writes them beside it, and then points the target at them.  Only the target's keys (and
versions) are shuffled, to find the few rows that change; the others are written from
where they are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.joins import fits_broadcast, left_lookup
from lodestar.operators.versions import latest_in_place
from lodestar.plans import star
from lodestar.sinks.tables import replace_contents

Sources = Mapping[str, DataFrame]


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` without those that equal a row of ``gone`` in all columns of ``gone``."""
    return rows.join(F.broadcast(gone) if fits_broadcast(gone) else gone, gone.columns, "left_anti").select(*rows.columns)


def look_up(target: DataFrame, batch: DataFrame, key: str, version: str, *carried: str) -> DataFrame:
    """Key, version and ``carried`` columns of the target rows whose keys ``batch`` holds,
    and whether it replaces them (``_replaced``).  Looked up at once, and checkpointed."""
    arriving = batch.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_version"))
    met = target.select(key, version, *carried).join(arriving, F.col(key) == F.col("_key"))
    replaced = F.coalesce(F.col("_version") > F.col(version), F.lit(False)).alias("_replaced")
    return met.select(key, version, *carried, "_key", replaced).checkpoint()


def merge_newer(target: DataFrame, batch: DataFrame, key: str, version: str, met: DataFrame | None = None) -> DataFrame:
    """Keyed upsert: a batch row replaces the target row of its key when its version
    is strictly later, and is inserted when the key is new; otherwise the target row
    stays.  The target must hold one row per key; the batch may hold several (its
    latest wins).  Merging the same batch twice changes nothing.

    ``met`` is what ``look_up`` returned for the same rows, if it was called before.
    """
    cols = target.columns
    met = look_up(target, batch, key, version) if met is None else met
    kept = without(target, met.where("_replaced").select(key, version))
    newest = latest_in_place(batch.select(*cols), [key], version)
    fresh = left_lookup(newest, met.select("_key", "_replaced"), key, "_key", null_keys=False).where("_key IS NULL OR _replaced")
    return kept.unionByName(fresh.select(*cols))


def upsert_table(spark: SparkSession, table: str, batch: DataFrame, key: str, version: str) -> None:
    """Merge ``batch`` into the keyed ``table`` (see ``merge_newer``)."""
    merged = merge_newer(spark.table(table), batch, key, version)
    replace_contents(spark, table, merged)


# --------------------------------------------------------------------------- fact

LINE_FACT_DDL = "line_id BIGINT, " + (
    "order_id BIGINT, product_id BIGINT, order_date TIMESTAMP_NTZ, customer_id BIGINT, employee_id BIGINT, "
    "total_value DECIMAL(38,6), quantity INT, department_id BIGINT, shift_id BIGINT, territory_id BIGINT, "
    "product_subcategory_id BIGINT, product_category_id BIGINT"
)
WATERMARK_DDL = "job STRING, watermark TIMESTAMP_NTZ"


def create_line_fact_tables(spark: SparkSession, database: str, fact_table: str, watermark_table: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{fact_table} ({LINE_FACT_DDL}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{watermark_table} ({WATERMARK_DDL}) USING parquet")


def read_watermark(spark: SparkSession, watermark_table: str, job: str) -> dt.datetime | None:
    rows = spark.table(watermark_table).where(F.col("job") == job).agg(F.max("watermark")).collect()
    return rows[0][0] if rows else None


def line_fact(src: Sources, lines: DataFrame) -> DataFrame:
    """Fact rows of the given (latest-version) lines, each tagged with its line id."""
    tagged = lines.withColumn("line_id", F.col("SalesOrderDetailID"))
    return star.fact_sales_from_lines(src, tagged, carry=["line_id"]).select("line_id", *star.FACT_COLUMNS)


def incremental_fact_upsert(
    spark: SparkSession,
    src: Sources,
    fact_table: str,
    watermark_table: str,
    cutoff: dt.datetime | None = None,
    job: str = "fact_sales_by_line",
) -> DataFrame:
    """Bring the line-versioned fact up to ``cutoff`` (None: all data).

    Only lines modified after the stored watermark (and up to the cutoff) are read.
    All fact rows of each touched line are replaced by the facts of its latest
    version.  The new watermark is stored only after the fact write has committed,
    so a run stopped at any point is simply redone by the next one.
    """
    mark = read_watermark(spark, watermark_table, job)
    detail = src["order_detail"]
    known = detail if cutoff is None else detail.where(F.col("ModifiedDate") <= F.lit(cutoff))
    changed = known if mark is None else known.where(F.col("ModifiedDate") > F.lit(mark))
    new_mark = changed.agg(F.max("ModifiedDate")).collect()[0][0]
    if new_mark is None:
        return spark.table(fact_table)
    touched = changed.select(F.col("SalesOrderDetailID").alias("line_id")).distinct()
    # A touched line's latest version is among the changed rows.
    fresh = line_fact(src, latest_in_place(changed, ["SalesOrderDetailID"], "ModifiedDate"))
    fact = spark.table(fact_table)
    replaced = fact.select("line_id").join(touched, "line_id", "left_semi").distinct().checkpoint()
    replace_contents(spark, fact_table, without(fact, replaced).unionByName(fresh))
    spark.createDataFrame([(job, new_mark)], WATERMARK_DDL).write.insertInto(watermark_table)
    return spark.table(fact_table)


# --------------------------------------------------------------------------- customers


def changed_customers(src: Sources, since: dt.datetime) -> DataFrame:
    """Ids of customers whose own row, or whose person's row, was modified at or
    after ``since`` (a person change reaches every customer pointing at it)."""
    own = src["sales_customer"].where(F.col("ModifiedDate") >= F.lit(since)).select(F.col("CustomerID").alias("changed_id"))
    people = src["person"].where(F.col("ModifiedDate") >= F.lit(since)).select(F.col("BusinessEntityID").alias("p_id"))
    via_person = (
        src["sales_customer"]
        .join(people, F.col("PersonID") == F.col("p_id"), "left_semi")
        .select(F.col("CustomerID").alias("changed_id"))
    )
    return own.unionByName(via_person).distinct()


def upsert_dim_customer(src: Sources, target: DataFrame, since: dt.datetime) -> DataFrame:
    """The customer dimension after merging every change made at or after ``since``:
    changed customers are recomputed from the current sources and replace (or join)
    their rows by customer_id; all other rows are kept as they are."""
    changed = changed_customers(src, since)
    recomputed = star.dim_customer(src).join(changed, F.col("customer_id") == F.col("changed_id"), "left_semi")
    kept = target.join(changed, F.col("customer_id") == F.col("changed_id"), "left_anti")
    return kept.unionByName(recomputed)
