"""The star models against their reference SQL, plus hand-built odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans import star
from lodestar.plans.sql import reference_sql
from tests.compare import assert_same_rows, normalized
from tests.conftest import duck_over, duck_with_star

MODELS = [
    "dim_product",
    "dim_department",
    "dim_shift",
    "dim_territory",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck_over(sf_dir), reference_sql(name))


def test_wide_fact_is_the_fact_with_names(spark, odd_dir):
    wide, fact = jobs.sales_wide(spark, odd_dir), jobs.fact_sales(spark, odd_dir)
    shared = [c for c in fact.columns if c in wide.columns]
    assert wide.count() == fact.count()
    assert wide.select(shared).exceptAll(fact.select(shared)).isEmpty()


def test_fact_schema(spark, small_dir):
    df = jobs.fact_sales(spark, small_dir)
    assert df.schema.simpleString() == (
        "struct<order_id:bigint,product_id:bigint,order_date:timestamp_ntz,customer_id:bigint,"
        "employee_id:bigint,total_value:decimal(38,6),quantity:int,department_id:bigint,"
        "shift_id:bigint,territory_id:bigint,product_subcategory_id:bigint,product_category_id:bigint>"
    )


def _golden_sources(spark):
    """A tiny hand-made star source set covering the awkward cases."""
    ts = dt.datetime
    frames = {
        "person": spark.createDataFrame(
            [(1, "Ana", "B", "Silva"), (2, "Sean", None, "O'Neil"), (3, "D'Arcy", "Q", "D'A'B"), (4, None, None, "Solo")],
            "BusinessEntityID BIGINT, FirstName STRING, MiddleName STRING, LastName STRING",
        ),
        "sales_customer": spark.createDataFrame(
            [(10, 1), (11, 2), (12, 3), (13, None), (14, 99)], "CustomerID BIGINT, PersonID BIGINT"
        ),
        "hr_employee": spark.createDataFrame([(1,), (2,), (4,), (9,)], "BusinessEntityID BIGINT"),
        "salesperson": spark.createDataFrame([(1,), (2,)], "BusinessEntityID BIGINT"),
        "department_history": spark.createDataFrame(
            [(1, 3, 1, ts(2020, 1, 1), None), (2, 3, 1, ts(2020, 1, 1), ts(2024, 1, 31)), (2, 4, 2, ts(2024, 2, 1), None), (4, 4, 2, ts(2020, 1, 1), None)],
            "BusinessEntityID BIGINT, DepartmentID BIGINT, ShiftID BIGINT, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ",
        ),
        "product": spark.createDataFrame(
            [(500, "Men's Cap", "Red", 7), (501, "Bolt", None, None), (502, None, "Black", 8)],
            "ProductID BIGINT, Name STRING, Color STRING, ProductSubcategoryID BIGINT",
        ),
        "product_subcategory": spark.createDataFrame(
            [(7, 2)], "ProductSubcategoryID BIGINT, ProductCategoryID BIGINT"
        ),
        "order_header": spark.createDataFrame(
            [(100, ts(2024, 1, 5), 10, 1, 1), (101, ts(2024, 2, 1), 11, 2, 1), (102, ts(2024, 3, 1), 13, None, 2), (103, ts(2024, 3, 2), 12, 4, 2)],
            "SalesOrderID BIGINT, OrderDate TIMESTAMP_NTZ, CustomerID BIGINT, SalesPersonID BIGINT, TerritoryID BIGINT",
        ),
        "order_detail": spark.createDataFrame(
            [(100, 500, 2, Decimal("20")), (100, 500, 2, Decimal("20")), (101, 501, 1, Decimal("5.5")), (102, 502, 3, Decimal("30")), (103, 999, 1, Decimal("1")), (199, 500, 1, Decimal("10"))],
            "SalesOrderID BIGINT, ProductID BIGINT, OrderQty INT, LineTotal DECIMAL(38,6)",
        ),
    }
    return frames


def test_golden_dimensions(spark):
    src = _golden_sources(spark)
    cust = sorted(tuple(r) for r in star.dim_customer(src).collect())
    assert cust == [
        (10, 1, "Ana", "B", "Silva", "Ana B Silva", "1 - Ana B Silva"),
        (11, 2, "Sean", "", "O Neil", "Sean  O Neil", "2 - Sean  O Neil"),
        (12, 3, "D'Arcy", "Q", "D A B", "D'Arcy Q D A B", "3 - D'Arcy Q D A B"),
        (13, 0, "", "", "", "  ", " -   "),
        (14, 99, "", "", "", "  ", " -   "),
    ]
    emp = sorted((tuple(r) for r in star.dim_employee(src).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert emp == [
        (1, "Ana", "B", "Silva", "Ana B Silva", "1 - Ana B Silva"),
        (2, "Sean", "", "O Neil", "Sean  O Neil", "2 - Sean  O Neil"),
        (4, None, "", "Solo", "  Solo", "4 -   Solo"),
        (None, None, "", None, "  ", " -   "),
    ]
    prod = sorted(tuple(r) for r in star.dim_product(src).collect())
    assert prod == [(500, "Men s Cap", "Red"), (501, "Bolt", ""), (502, None, "Black")]


def test_golden_fact(spark):
    src = _golden_sources(spark)
    rows = star.fact_sales(src).select(
        "order_id", "employee_id", "total_value", "department_id", "shift_id", "territory_id",
        "product_subcategory_id", "product_category_id",
    ).collect()
    got = sorted(tuple(r) for r in rows)
    d = Decimal
    assert got == sorted([
        (100, 1, d("20.000000"), 3, 1, 1, 7, 2),
        (100, 1, d("20.000000"), 3, 1, 1, 7, 2),
        (101, 2, d("5.500000"), 3, 1, 1, None, None),
        (101, 2, d("5.500000"), 4, 2, 1, None, None),
        (102, 0, d("30.000000"), 0, 0, 2, 8, None),
        (103, 4, d("1.000000"), 0, 0, 2, None, None),
        (199, 0, d("10.000000"), 0, 0, None, 7, 2),
    ], key=lambda r: tuple((v is None, v or 0) for v in r))


def test_golden_dated_department_one_row_per_line(spark):
    src = _golden_sources(spark)
    rows = star.fact_sales_dated_department(src).select("order_id", "department_id", "shift_id").collect()
    got = sorted(tuple(r) for r in rows)
    # Order 101 (2024-02-01) falls in employee 2's second post only.
    assert got == [(100, 3, 1), (100, 3, 1), (101, 4, 2), (102, 0, 0), (103, 0, 0), (199, 0, 0)]


def test_shuffle_path_equals_broadcast_path(spark, sf_dir):
    spark.conf.set("lodestar.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.fact_sales(spark, sf_dir)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        got = shuffled.groupBy().agg(F.count("*"), F.sum("total_value")).collect()
    finally:
        spark.conf.unset("lodestar.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = jobs.fact_sales(spark, sf_dir).groupBy().agg(F.count("*"), F.sum("total_value")).collect()
    assert got == want
    assert "BroadcastHashJoin" not in plan


WIDE_SQL = """
SELECT f.*, c.full_name AS customer_name, e.full_name AS employee_name, p.product, p.color,
       d.department, s.shift, t.territory, t.country, t.continent
FROM fact_sales f
LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN dim_employee e USING (employee_id)
LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_department d USING (department_id)
LEFT JOIN dim_shift s USING (shift_id) LEFT JOIN dim_territory t USING (territory_id)
"""


def test_wide_sales_name_the_keys_of_the_fact(spark, small_dir):
    assert_same_rows(jobs.sales_wide(spark, small_dir), duck_with_star(spark, small_dir), WIDE_SQL)


def test_wide_sales_without_broadcasts(spark, small_dir):
    """Same rows when every side is too large to broadcast; the lines are shuffled once
    for all that is known of their orders, and no join compares a key that defaults to 0."""
    expected = jobs.sales_wide(spark, small_dir).collect()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "lodestar.broadcast.maxRows": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = jobs.sales_wide(spark, small_dir)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert normalized(df.collect()) == normalized(expected)
    finally:
        for key in settings:
            spark.conf.unset(key)
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert joins and not any(f"({key}#" in line for line in joins for key in ("employee_id", "department_id", "shift_id"))
