"""Streams over files that a test writes, with stops and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodestar.plans import star
from lodestar.sources.tables import SOURCE_SCHEMAS
from lodestar.streaming.lines import read_stream, start_daily_sales
from lodestar.streaming.waiting import read_waiting_fact, start_waiting_fact


def _rows(spark, table, rows, columns):
    """Rows of a source table in which all other columns are NULL."""
    wanted = spark.createDataFrame([], SOURCE_SCHEMAS[table]).schema
    known = spark.createDataFrame(rows, columns)
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted])


def test_lines_wait_for_their_headers(spark, tmp_path):
    date = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    lines = [(1, 10, Decimal("1.234567"), 2), (1, 10, Decimal("1.234567"), 2), (2, 11, None, 3), (3, None, Decimal("5"), 1), (1, 12, Decimal("9"), None)]
    headers = [(1, date, 100, 7, None), (2, date, None, None, 4), (9, date, 1, 1, 1)]  # order 3 has none
    line_columns = "SalesOrderID LONG, ProductID LONG, LineTotal DECIMAL(38,6), OrderQty INT"
    header_columns = "SalesOrderID LONG, OrderDate TIMESTAMP_NTZ, CustomerID LONG, SalesPersonID LONG, TerritoryID LONG"
    src = {t: _rows(spark, t, [], "SalesOrderID LONG") for t in ("product_subcategory",)}
    src["product"] = _rows(spark, "product", [(10, 5)], "ProductID LONG, ProductSubcategoryID LONG")
    src["salesperson"] = src["hr_employee"] = _rows(spark, "salesperson", [(7,)], "BusinessEntityID LONG")
    src["department_history"] = _rows(spark, "department_history", [(7, 1, 1), (7, 2, 3)], "BusinessEntityID LONG, DepartmentID LONG, ShiftID LONG")

    def arrive(number, some_lines, some_headers):
        _rows(spark, "order_detail", some_lines, line_columns).write.parquet(f"{tmp_path}/lines/{number}")
        _rows(spark, "order_header", some_headers, header_columns).write.parquet(f"{tmp_path}/headers/{number}")
        streams = [read_stream(spark, t, f"{tmp_path}/{n}/*", 100) for n, t in (("lines", "order_detail"), ("headers", "order_header"))]
        start_waiting_fact(src, *streams, f"{tmp_path}/fact", f"{tmp_path}/checkpoint").awaitTermination()
        known = src | {"order_detail": _rows(spark, "order_detail", seen[0], line_columns), "order_header": _rows(spark, "order_header", seen[1], header_columns)}
        want, got = star.fact_sales(known), read_waiting_fact(spark, f"{tmp_path}/fact")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

    seen = lines[:4], headers[1:2]
    arrive(0, *seen)
    patient = read_waiting_fact(spark, f"{tmp_path}/fact", dt.timedelta(hours=1))
    assert {r.order_id for r in patient.collect()} == {2}
    seen = lines, headers
    arrive(1, lines[4:], [headers[0], headers[2]])


def test_headers_and_lines_meet_without_state_for_each_order(spark, tmp_path):
    """Orders are matched by joins, not one after the other by a function of their own."""
    src = {t: _rows(spark, t, [], f"{key} LONG") for t, key in (("product", "ProductID"), ("product_subcategory", "ProductSubcategoryID"))}
    src |= {t: _rows(spark, t, [], "BusinessEntityID LONG") for t in ("salesperson", "hr_employee", "department_history")}
    _rows(spark, "order_detail", [(1,), (2,)], "SalesOrderID LONG").write.parquet(f"{tmp_path}/lines/0")
    _rows(spark, "order_header", [(2, 5)], "SalesOrderID LONG, CustomerID LONG").write.parquet(f"{tmp_path}/headers/0")
    streams = [read_stream(spark, t, f"{tmp_path}/{n}/*", 100) for n, t in (("lines", "order_detail"), ("headers", "order_header"))]
    query = start_waiting_fact(src, *streams, f"{tmp_path}/fact", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
    found = read_waiting_fact(spark, f"{tmp_path}/fact").select("order_id", "customer_id").collect()
    assert sorted(map(tuple, found)) == [(1, None), (2, 5)]


def test_a_line_moved_to_another_order_corrects_both_days(spark, tmp_path):
    days = [dt.datetime(2024, 5, d, 23) for d in (1, 2, 3)]
    headers = _rows(spark, "order_header", [(1, days[0]), (2, days[1]), (3, days[2])], "SalesOrderID LONG, OrderDate TIMESTAMP_NTZ")
    spark.sql(f"CREATE DATABASE moved_lines LOCATION '{tmp_path}/moved_lines'")
    spark.createDataFrame([], SOURCE_SCHEMAS["order_detail"]).write.saveAsTable("moved_lines.order_lines")
    spark.sql("CREATE TABLE moved_lines.daily (order_day DATE, lines BIGINT, quantity BIGINT, revenue DECIMAL(38,6)) USING parquet")
    columns = "SalesOrderID LONG, SalesOrderDetailID LONG, OrderQty INT, LineTotal DECIMAL(38,6), ModifiedDate TIMESTAMP_NTZ"

    def arrive(number, *lines):
        _rows(spark, "order_detail", lines, columns).write.parquet(f"{tmp_path}/lines/{number}")
        stream = read_stream(spark, "order_detail", f"{tmp_path}/lines/*", 100)
        start_daily_sales(stream, headers, "moved_lines.order_lines", "moved_lines.daily", f"{tmp_path}/checkpoint").awaitTermination()
        spark.catalog.refreshTable("moved_lines.daily")  # the stream has a session of its own
        return {r.order_day.day: (r.lines, r.quantity, r.revenue) for r in spark.table("moved_lines.daily").collect()}

    one, two = Decimal(1), Decimal(2)
    assert arrive(0, (1, 10, 1, one, days[0]), (1, 11, 1, one, days[0]), (3, 12, 5, two, days[0])) == {1: (2, 2, two), 3: (1, 5, two)}
    assert arrive(1, (2, 10, 4, two, days[1])) == {1: (1, 1, one), 2: (1, 4, two), 3: (1, 5, two)}
