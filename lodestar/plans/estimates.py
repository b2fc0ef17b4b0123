"""Cheap estimates and samples for quick analysis at scale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import year_month
from lodestar.operators.joins import left_lookup
from lodestar.operators.sampling import stratified_sample
from lodestar.plans.lines import latest_lines, latest_order_lines

Sources = Mapping[str, DataFrame]


def approx_distinct_customers_by_month(src: Sources, relative_sd: float = 0.01) -> DataFrame:
    """Distinct buying customers per order month, estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per month instead of a set of customer ids,
    so memory does not grow with the number of customers.
    """
    orders = src["order_header"].where(F.col("CustomerID").isNotNull())
    return orders.groupBy(year_month("OrderDate").alias("order_month")).agg(
        F.approx_count_distinct("CustomerID", relative_sd).cast("bigint").alias("customers")
    )


def approx_line_total_quantiles(src: Sources, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of current line value per territory.

    ``percentile_approx`` keeps a bounded quantile summary per group; with the default
    accuracy the rank error is at most n / 10,000.  Values are actual line totals.
    """
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), "TerritoryID")
    lines = latest_order_lines(src).select("SalesOrderID", "LineTotal")
    joined = lines.join(header, F.col("SalesOrderID") == F.col("h_order"), "inner")
    per = joined.groupBy("TerritoryID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("LineTotal", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per.select(
        "TerritoryID",
        "lines",
        F.col("q")[0].cast("decimal(38,6)").alias("p50"),
        F.col("q")[1].cast("decimal(38,6)").alias("p90"),
        F.col("q")[2].cast("decimal(38,6)").alias("p99"),
    )


def approx_top_products(src: Sources, min_share: float = 0.01, tracked: int = 65_536) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, found in one pass with a
    frequent-items sketch that tracks at most ``tracked`` products per task.

    Counts are off by at most about 4 / ``tracked`` of all lines.  Every product that
    reaches ``min_share`` is returned, and none of less than half of it.
    """
    most = int(2 / min_share)  # no more products can reach half the share
    top = F.expr(f"approx_top_k(ProductID, {most}, {tracked})")
    found = src["order_detail"].agg(top.alias("top"), F.count(F.lit(1)).alias("lines")).select("lines", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.col("lines") * (min_share * 0.75))).select(
        F.col("item").alias("ProductID"), F.col("count").alias("est_lines")
    )


SAMPLE_COLUMNS = (
    "SalesOrderID",
    "SalesOrderDetailID",
    "CarrierTrackingNumber",
    "OrderQty",
    "ProductID",
    "SpecialOfferID",
    "UnitPrice",
    "UnitPriceDiscount",
    "LineTotal",
    "ModifiedDate",
)


def stratified_line_sample(src: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ceil(fraction x n) current lines of every territory.

    Lines without a header, or whose header has no territory, form one stratum.
    """
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), F.col("TerritoryID").alias("stratum"))
    lines = latest_order_lines(src).select("SalesOrderDetailID", "SalesOrderID")
    strata = left_lookup(lines, header, "SalesOrderID", "h_order", broadcast=False, null_keys=False).select("SalesOrderDetailID", "stratum")
    sample = stratified_sample(strata, "stratum", "SalesOrderDetailID", fraction, seed)
    # Only the sampled lines are read in full.
    sampled = src["order_detail"].join(sample, "SalesOrderDetailID")
    return latest_lines(sampled).select(*SAMPLE_COLUMNS, "stratum")


def customer_sketches(src: Sources, precision: int = 15) -> DataFrame:
    """Per order month a sketch of its customers: at most 2**(``precision`` + 3) bytes,
    however many customers there are.  Sketches of several months can be merged into one
    period with ``theta_union_agg``."""
    month = year_month("OrderDate").alias("month")
    return src["order_header"].where(F.col("OrderDate").isNotNull()).groupBy(month).agg(F.theta_sketch_agg("CustomerID", precision).alias("customers"))


def new_and_returning_customers(sketches: DataFrame) -> DataFrame:
    """For every two months the estimated numbers of customers who bought in both, only in
    the later, and only in the earlier.  ``sketches`` are stored ``customer_sketches``; no
    order is read.  The sketches are few, one per month."""
    earlier, later = (sketches.select(F.col("month").alias(f"{side}_month"), F.col("customers").alias(side)) for side in ("earlier", "later"))
    pairs = earlier.join(later, F.col("earlier_month") < F.col("later_month"))
    return pairs.select(
        "earlier_month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("earlier", "later")).alias("returning_customers"),
        F.theta_sketch_estimate(F.theta_difference("later", "earlier")).alias("new_customers"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "later")).alias("lost_customers"),
    )
