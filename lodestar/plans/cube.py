"""Sales figures with subtotals at every level of time, place and product.

Revenue and quantity are summed in the lowest groups and added up from there.  An order or a
customer can be in several of these groups, so it is counted anew at each level.  Its rows
are brought together for that, and only counts leave the task: the rows themselves are never
repeated for each level.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import left_lookup
from lodestar.plans import star

Sources = Mapping[str, DataFrame]

# Per dimension: its level column, and the columns that each level shows.
LEVELS: dict[str, dict[str, list[str]]] = {
    "product_level": {
        "all": [],
        "category": ["product_category_id"],
        "subcategory": ["product_category_id", "product_subcategory_id"],
    },
    "place_level": {
        "all": [],
        "continent": ["continent"],
        "country": ["continent", "country"],
        "territory": ["continent", "country", "territory_id"],
    },
    "time_level": {"all": [], "year": ["order_year"], "month": ["order_year", "order_month"]},
}
ATTRIBUTES = ["order_year", "order_month", "continent", "country", "territory_id", "product_category_id", "product_subcategory_id"]
KEYS = ["time_level", "place_level", "product_level", *ATTRIBUTES]


#: Rows that are counted at a time, about: 20 MB.
ROWS_PER_SHARE = 200_000


def _at_levels(rows: DataFrame) -> DataFrame:
    """``rows`` repeated for each combination of levels."""
    for level, shown in LEVELS.items():
        columns = max(shown.values(), key=len)
        choices = [
            F.struct(F.lit(name).alias(level), *[(F.col(c) if c in kept else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns])
            for name, kept in shown.items()
        ]
        rows = rows.select(*[c for c in rows.columns if c not in columns], F.inline(F.array(*choices)))
    return rows


def _different(rows: DataFrame, column: str, name: str, shares: int) -> DataFrame:
    """The number of different values of ``column`` at each combination of levels, in
    ``shares`` parts that add up.  ``rows`` have the attributes and ``column``."""

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for levels in itertools.product(*[shown.items() for shown in LEVELS.values()]):
            kept = [c for _, columns in levels for c in columns]
            found = table.group_by(kept, use_threads=False).aggregate([(column, "count_distinct")])
            own = dict(zip(LEVELS, [pa.repeat(level, len(found)) for level, _ in levels]))
            own |= {c: found[c] if c in kept else pa.nulls(len(found), table.schema.field(c).type) for c in ATTRIBUTES}
            parts.append(pa.table([own[c] for c in KEYS] + [found[f"{column}_count_distinct"]], names=[*KEYS, name]))
        return pa.concat_tables(parts)

    kinds = dict(rows.dtypes)
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in KEYS) + f", {name} bigint"
    return rows.groupBy(F.pmod(F.xxhash64(column), F.lit(shares))).applyInArrow(count, schema)


def sales_cube(src: Sources) -> DataFrame:
    """Revenue, quantity, and distinct orders and customers of the sales fact for each
    combination of a time level (all, year, month), a place level (all, continent,
    country, territory) and a product level (all, category, subcategory).

    Columns below a row's level are NULL.  NULLs of the data form groups of their own,
    which the level columns tell apart.
    """
    territories = star.dim_territory(src).select(F.col("territory_id").alias("t_id"), "continent", "country")
    fact = star.fact_sales(src).withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    own = [c for c in ATTRIBUTES if c in fact.columns]

    def placed(rows: DataFrame) -> DataFrame:
        return left_lookup(rows, territories, "territory_id", "t_id").drop("t_id")

    rows = _at_levels(placed(fact.groupBy(*own).agg(F.sum("total_value").alias("revenue"), F.sum("quantity").alias("quantity"))))
    shares = 1 + src["order_detail"].count() // ROWS_PER_SHARE
    for name, column in (("orders", "order_id"), ("customers", "customer_id")):
        values = fact.where(F.col(column).isNotNull()).select(*own, column).distinct()
        rows = rows.unionByName(_different(placed(values), column, name, shares), allowMissingColumns=True)
    return rows.groupBy(*KEYS).agg(
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "customers")],
    )
