"""Data-quality audits run before or after a star load.

* ``source_schema_check`` / ``assert_source_schemas``: extracts against their declared
  schemas (metadata only, no data scan);
* ``null_profile``: NULL, blank and distinct counts of every source column;
* ``orphan_key_report``: references that point to no row, for every key the load
  relies on;
* ``header_line_consistency``: orders with no lines and lines with no order;
* ``fact_fanout_audit`` and ``reconcile_line_totals``: how the fact's history fan-out
  changes row counts and totals;
* ``quarantine_order_lines``: the first failed validation rule of every line, with
  ``route_quarantine`` writing clean and quarantined rows to separate tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodestar.functions.text import year_month
from lodestar.operators.joins import left_lookup
from lodestar.plans import star
from lodestar.sinks.tables import conform_to_table, publish, stage_contents
from lodestar.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES, SourceTables, read_sources

Sources = Mapping[str, DataFrame]
MONEY = "decimal(38,6)"

# Every foreign key the star load relies on: (source table, column, target table, column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("sales_customer", "PersonID", "person", "BusinessEntityID"),
    ("hr_employee", "BusinessEntityID", "person", "BusinessEntityID"),
    ("salesperson", "BusinessEntityID", "person", "BusinessEntityID"),
    ("hr_employee", "ManagerID", "hr_employee", "BusinessEntityID"),
    ("department_history", "BusinessEntityID", "hr_employee", "BusinessEntityID"),
    ("department_history", "DepartmentID", "department", "DepartmentID"),
    ("department_history", "ShiftID", "work_shift", "ShiftID"),
    ("product", "ProductSubcategoryID", "product_subcategory", "ProductSubcategoryID"),
    ("sales_customer", "TerritoryID", "sales_territory", "TerritoryID"),
    ("salesperson", "TerritoryID", "sales_territory", "TerritoryID"),
    ("order_header", "TerritoryID", "sales_territory", "TerritoryID"),
    ("order_header", "CustomerID", "sales_customer", "CustomerID"),
    ("order_header", "SalesPersonID", "salesperson", "BusinessEntityID"),
    ("order_detail", "SalesOrderID", "order_header", "SalesOrderID"),
    ("order_detail", "ProductID", "product", "ProductID"),
)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def orphan_key_report(src: Sources) -> DataFrame:
    """Per reference: rows with a value, rows whose value has no target row, and the
    number of such distinct values.

    Each table is read once for all its references, and once for its keys.  Values are
    first counted per distinct value (map-side combined), so only one row per distinct
    value meets the target's keys.
    """
    cells: dict[str, list[Column]] = {}
    for table, column, target, key in REFERENCES:
        names = (F.lit(f"{table}.{column}").alias("source"), F.lit(f"{target}.{key}").alias("target"))
        cells.setdefault(table, []).append(F.struct(*names, F.col(column).cast("bigint").alias("value")))
    values = _union(src[table].select(F.inline(F.array(*refs))) for table, refs in cells.items()).where("value IS NOT NULL")
    counts = values.groupBy("source", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = _union(
        src[target].select(F.lit(f"{target}.{key}").alias("k_target"), F.col(key).cast("bigint").alias("k_value"))
        for target, key in dict.fromkeys((t, k) for _, _, t, k in REFERENCES)
    ).distinct()
    joined = counts.join(keys, (F.col("target") == F.col("k_target")) & (F.col("value") == F.col("k_value")), "left")
    orphan = F.col("k_value").isNull()
    found = joined.groupBy("source").agg(
        F.sum("n").alias("checked_rows"), F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values")
    )
    listed = counts.sparkSession.createDataFrame([(f"{s}.{c}", f"{t}.{k}") for s, c, t, k in REFERENCES], "source STRING, target STRING")
    return listed.join(found, "source", "left").select(
        "source", "target", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("checked_rows", "orphan_rows", "orphan_values")]
    )


def header_line_consistency(src: Sources) -> DataFrame:
    """Order ids present in only one of headers and lines: 'no_lines' or 'no_header'."""
    lines = src["order_detail"].groupBy(F.col("SalesOrderID").alias("d_order")).agg(
        F.count(F.lit(1)).alias("line_rows")
    )
    headers = src["order_header"].select(F.col("SalesOrderID").alias("h_order")).distinct()
    joined = headers.join(lines, F.col("h_order") == F.col("d_order"), "full_outer")
    return joined.where(F.col("h_order").isNull() | F.col("d_order").isNull()).select(
        F.coalesce("h_order", "d_order").alias("SalesOrderID"),
        F.when(F.col("d_order").isNull(), F.lit("no_lines")).otherwise(F.lit("no_header")).alias("issue"),
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
    )


def _history_per_salesperson(src: Sources) -> DataFrame:
    """Number of fact rows each salesperson id fans a line out to (>= 1)."""
    reach = star.staff_history(src)
    return reach.groupBy("sp_id").agg(
        F.greatest(F.count("hist_emp"), F.lit(1)).cast("int").alias("fan")
    )


def fact_fanout_audit(src: Sources) -> DataFrame:
    """Histogram of fact rows per order line, with value in and out.

    Computed without building the fact: each header gets its salesperson's fan-out
    factor and each line takes its header's factor.
    """
    headers = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), F.col("SalesPersonID").alias("h_sp"))
    headers = left_lookup(headers, _history_per_salesperson(src), "h_sp", "sp_id")
    lines = src["order_detail"].select(F.col("SalesOrderID").alias("d_order"), "LineTotal")
    joined = left_lookup(lines, headers, "d_order", "h_order", broadcast=False)
    fan = F.coalesce("fan", F.lit(1)).cast("int")
    return joined.withColumn("fact_rows", fan).groupBy("fact_rows").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("LineTotal").cast(MONEY).alias("value_in"),
        F.sum(F.col("LineTotal") * F.col("fact_rows").cast("decimal(10,0)")).cast(MONEY).alias("value_out"),
    )


def reconcile_line_totals(src: Sources) -> DataFrame:
    """Per order month: line count and total going in, fact rows and total coming out."""
    headers = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), "OrderDate")
    lines = left_lookup(
        src["order_detail"].select("SalesOrderID", "LineTotal"), headers, "SalesOrderID", "h_order", broadcast=False
    )
    source = lines.groupBy(year_month("OrderDate").alias("s_month")).agg(
        F.count(F.lit(1)).alias("source_lines"), F.sum("LineTotal").cast(MONEY).alias("source_total")
    )
    fact = star.fact_sales(src).groupBy(year_month("order_date").alias("f_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_value").cast(MONEY).alias("fact_total")
    )
    joined = source.join(fact, source["s_month"].eqNullSafe(fact["f_month"]), "full_outer")
    return joined.select(
        F.when(F.col("s_month").isNotNull() | F.col("f_month").isNotNull(), F.coalesce("s_month", "f_month")).alias("order_month"),
        F.coalesce("source_lines", F.lit(0)).cast("bigint").alias("source_lines"),
        F.coalesce("source_total", F.lit(0)).cast(MONEY).alias("source_total"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("fact_total", F.lit(0)).cast(MONEY).alias("fact_total"),
        (F.coalesce("fact_total", F.lit(0)) - F.coalesce("source_total", F.lit(0))).cast(MONEY).alias("difference"),
    )


# --------------------------------------------------------------------------- schemas


SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("found_type", StringType()),
        StructField("status", StringType()),
    ]
)


def schema_differences(expected: StructType, found: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column, expected type, found type, status) for every column of either schema.

    Names compare case-insensitively; types by their Spark SQL names.
    """
    exp = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in expected.fields}
    fnd = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in found.fields}
    rows = []
    for key in list(exp) + [k for k in fnd if k not in exp]:
        e, f = exp.get(key), fnd.get(key)
        name = (e or f)[0]
        if e and f:
            status = "ok" if e[1] == f[1] else "type_mismatch"
        else:
            status = "missing" if e else "extra"
        rows.append((name, e[1] if e else None, f[1] if f else None, status))
    return rows


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every source extract's found columns and types against the declared schema.

    Only file footers are read.  The result has one row per column of either schema
    with status 'ok', 'missing', 'extra' or 'type_mismatch'.
    """
    return spark.createDataFrame(_source_differences(spark, read_sources(spark, folder)), SCHEMA_CHECK_SCHEMA)


def _source_differences(spark: SparkSession, src: Sources) -> list[tuple]:
    """One row per column, as in ``source_schema_check``.  Extracts are read with their
    declared schema, which hides what the files hold, so the files are asked."""
    rows = []
    for table in SOURCE_TABLES:
        found = src.found_schema(table) if isinstance(src, SourceTables) else src[table].schema
        rows += [(table, *r) for r in schema_differences(_ddl_schema(spark, SOURCE_SCHEMAS[table]), found)]
    return rows


def assert_source_schemas(spark: SparkSession, src: Sources) -> None:
    """Stop a load before it starts when any source deviates from its schema."""
    bad = [r for r in _source_differences(spark, src) if r[-1] != "ok"]
    if bad:
        detail = "; ".join(f"{table}.{column}: {status}" for table, column, _, _, status in bad)
        raise ValueError(f"sources do not match their declared schemas: {detail}")


def _ddl_schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


# --------------------------------------------------------------------------- profile


def null_profile(src: Sources) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every source column.

    Every cell becomes a (column, value) pair.  Pairs are counted once, combined before
    the shuffle, and all figures follow from these counts.
    """
    columns = [(t, f.name, isinstance(f.dataType, StringType)) for t in SOURCE_TABLES for f in src[t].schema.fields]
    number = {(t, c): i for i, (t, c, _) in enumerate(columns)}

    def cells(table: str) -> DataFrame:
        df = src[table]
        pairs = [F.struct(F.lit(number[table, c]).alias("number"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        return df.select(F.inline(F.array(*pairs)))

    counts = _union(map(cells, SOURCE_TABLES)).groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("number").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").rlike(r"(?U)^\s*$"), F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    listed = counts.sparkSession.createDataFrame(
        [(i, *c) for i, c in enumerate(columns)], "number INT, table_name STRING, column_name STRING, is_text BOOLEAN"
    )
    figures = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows", "nulls", "blanks", "distinct_values")}
    figures["blanks"] = F.when(F.col("is_text"), figures["blanks"])
    return listed.join(found, "number", "left").select("table_name", "column_name", *[v.alias(c) for c, v in figures.items()])


# --------------------------------------------------------------------------- quarantine

LINE_COLUMNS = (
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


def quarantine_order_lines(src: Sources) -> DataFrame:
    """Every order line as delivered with ``reason``: its first failed rule, or NULL.

    Rules in order: 'missing_header', 'unknown_product', 'bad_quantity' (NULL or <= 0),
    'total_mismatch' (LineTotal differs from qty x price x (1 - discount) rounded
    half-up to 6 places) and 'duplicate' (an extra copy of an identical row; one copy
    of each group is kept).  Identical rows are grouped once with a count (map-side
    combined) and expanded back, so a heavily repeated row never piles up in one
    window partition.
    """
    lines = src["order_detail"]
    headers = src["order_header"].select(F.col("SalesOrderID").alias("h_order")).distinct()
    products = src["product"].select(F.col("ProductID").alias("p_id")).distinct()
    grouped = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    checked = left_lookup(grouped, headers, "SalesOrderID", "h_order", broadcast=False)
    checked = left_lookup(checked, products, "ProductID", "p_id")
    expected_total = F.round(
        F.col("OrderQty").cast("decimal(10,0)") * F.col("UnitPrice") * (F.lit(1) - F.col("UnitPriceDiscount")), 6
    )
    first_rule = (
        F.when(F.col("h_order").isNull(), F.lit("missing_header"))
        .when(F.col("p_id").isNull(), F.lit("unknown_product"))
        .when(F.col("OrderQty").isNull() | (F.col("OrderQty") <= 0), F.lit("bad_quantity"))
        .when(~F.col("LineTotal").eqNullSafe(expected_total), F.lit("total_mismatch"))
    )
    # One row of the group keeps the group's rule; the other copies are duplicates
    # unless an earlier rule already failed (identical rows fail identically).
    expanded = checked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    reason = F.when(first_rule.isNotNull(), first_rule).when(F.col("_copy") > 1, F.lit("duplicate"))
    return expanded.select(*LINE_COLUMNS, reason.alias("reason"))


QUARANTINE_DDL = (
    "SalesOrderID BIGINT, SalesOrderDetailID BIGINT, CarrierTrackingNumber STRING, OrderQty INT, ProductID BIGINT, "
    "SpecialOfferID BIGINT, UnitPrice DECIMAL(19,4), UnitPriceDiscount DECIMAL(19,4), LineTotal DECIMAL(38,6), "
    "ModifiedDate TIMESTAMP_NTZ, reason STRING"
)


def route_quarantine(spark: SparkSession, checked: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Make the rows of ``checked`` without a reason the contents of ``clean_table``, and
    the others, with their reason, those of ``quarantine_table``.

    The checks run once: one write splits the rows into two partitions, and each table is
    then pointed at its own.  Missing tables are created.
    """
    clean_ddl = QUARANTINE_DDL.removesuffix(", reason STRING")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {clean_table} ({clean_ddl}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine_table} ({QUARANTINE_DDL}) USING parquet")
    rows = conform_to_table(checked, spark.table(quarantine_table).schema).withColumn("clean", F.col("reason").isNull())
    version = stage_contents(spark, quarantine_table, rows, partition_by=["clean"])
    publish(spark, quarantine_table, version, "clean=false")
    publish(spark, clean_table, version, "clean=true")


# --------------------------------------------------------------------------- references


def discover_references(src: Sources, min_share: float = 0.9) -> DataFrame:
    """Which id columns refer to which, judged by their values alone.

    Every BIGINT column is compared with every key (a column without NULLs or repeated
    values): a pair is reported if at least ``min_share`` of the column's rows hold a value
    of the key.  ``used_values`` of ``key_values`` tell real references from chance matches
    of small numbers.  Values are counted per column before they are compared.
    """
    counts = None
    for name in src:
        ids = [c for c, kind in src[name].dtypes if kind == "bigint"]
        values = F.explode(F.array(*[F.struct(F.lit(f"{name}.{c}").alias("source"), F.col(c).alias("value")) for c in ids]))
        part = src[name].select(values.alias("v")).groupBy("v.source", "v.value").agg(F.count("*").alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.checkpoint()
    filled = F.col("value").isNotNull()
    columns = counts.groupBy("source").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("checked_rows"),
        F.count_if(filled).alias("key_values"),
        (F.bool_and(filled) & (F.max("n") == 1)).alias("is_key"),
    )
    columns = columns.checkpoint()  # one row per column
    keys = columns.where("is_key").select(F.col("source").alias("target"), "key_values")
    # The keys are fewer than the columns.  Broadcast, they leave a column's values spread over
    # all tasks; a join by name would gather them in one.
    values = counts.join(F.broadcast(keys), F.col("source") == F.col("target")).select("target", "key_values", F.col("value").alias("key"))
    met = counts.join(values, F.col("value") == F.col("key")).where("source <> target")
    met = met.groupBy("source", "target", "key_values").agg(F.sum("n").alias("matched_rows"), F.count("*").alias("used_values"))
    found = met.join(columns.select("source", "checked_rows"), "source").where(F.col("matched_rows") >= F.col("checked_rows") * min_share - 1e-9)
    return found.select("source", "target", "checked_rows", "matched_rows", "key_values", "used_values")


# --------------------------------------------------------------------------- star coverage

# Fact key column → the dimension (and its key) it points to.
STAR_KEYS: tuple[tuple[str, str, str], ...] = (
    ("customer_id", "dim_customer", "customer_id"),
    ("employee_id", "dim_employee", "employee_id"),
    ("product_id", "dim_product", "product_id"),
    ("department_id", "dim_department", "department_id"),
    ("shift_id", "dim_shift", "shift_id"),
    ("territory_id", "dim_territory", "territory_id"),
)


def star_key_coverage(src: Sources) -> DataFrame:
    """Per fact key column: fact rows, rows with a NULL key, rows with the 'unknown'
    key 0 that no dimension row carries, and rows (and distinct values) of other
    keys missing from their dimension.

    The fact is computed once: its six key columns are stacked into (column, value)
    pairs and counted per distinct value (map-side combined) before they meet the
    stacked dimension keys.
    """
    fact = star.fact_sales(src)
    stacked = fact.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("value")) for c, _, _ in STAR_KEYS])).alias("k")
    ).select("k.*")
    counts = stacked.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("n"))
    dims = None
    for column, dim, key in STAR_KEYS:
        part = (
            star.DIMENSION_MODELS[dim](src)
            .where(F.col(key).isNotNull())
            .select(F.lit(column).alias("d_column"), F.col(key).alias("d_key"))
            .distinct()
        )
        dims = part if dims is None else dims.unionByName(part)
    joined = counts.join(
        dims, (F.col("key_column") == F.col("d_column")) & (F.col("value") == F.col("d_key")), "left"
    )
    absent = F.col("d_key").isNull() & F.col("value").isNotNull()
    out = joined.groupBy("key_column").agg(
        F.sum("n").alias("fact_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(absent & (F.col("value") == 0), F.col("n")).otherwise(0)).alias("unknown_keys"),
        F.sum(F.when(absent & (F.col("value") != 0), F.col("n")).otherwise(0)).alias("missing_rows"),
        F.count_if(absent & (F.col("value") != 0)).alias("missing_values"),
    )
    names = F.create_map(*[x for c, d, _ in STAR_KEYS for x in (F.lit(c), F.lit(d))])
    return out.select(
        "key_column",
        names[F.col("key_column")].alias("dimension"),
        *[F.col(c).cast("bigint").alias(c) for c in ("fact_rows", "null_keys", "unknown_keys", "missing_rows", "missing_values")],
    )
