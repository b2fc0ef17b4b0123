"""Approximate queries checked against exact answers within their stated bounds,
and the stratified sample checked for exact per-stratum sizes and determinism."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.operators.sampling import stratified_sample
from lodestar.plans import estimates
from lodestar.plans.sql import reference_sql
from tests.conftest import duck_over


def test_distinct_customers_within_five_percent(spark, sf_dir):
    got = {r["order_month"]: r["customers"] for r in jobs.approx_distinct_customers_by_month(spark, sf_dir).collect()}
    exact = dict(
        duck_over(sf_dir)
        .sql(
            "SELECT strftime(OrderDate, '%Y-%m'), COUNT(DISTINCT CustomerID) FROM order_header "
            "WHERE CustomerID IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_quantiles_within_rank_bound(spark, sf_dir):
    con = duck_over(sf_dir)
    rows = jobs.approx_line_total_quantiles(spark, sf_dir).collect()
    values = {}
    latest = reference_sql("latest_order_lines")
    for terr, total in con.sql(
        f"SELECT h.TerritoryID, l.LineTotal FROM ({latest}) l JOIN order_header h ON h.SalesOrderID = l.SalesOrderID"
    ).fetchall():
        values.setdefault(terr, []).append(total)
    assert {r["TerritoryID"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["TerritoryID"]])
        n = len(vals)
        assert r["lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_products_bounds(spark, sf_dir):
    got = {r["ProductID"]: r["est_lines"] for r in jobs.approx_top_products(spark, sf_dir).collect()}
    con = duck_over(sf_dir)
    n = con.sql("SELECT COUNT(*) FROM order_detail").fetchall()[0][0]
    exact = dict(con.sql("SELECT ProductID, COUNT(*) FROM order_detail GROUP BY 1").fetchall())
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_top_products_with_tiny_summary(spark):
    # A skewed column: product 1 on half the lines, 2 on a fifth, NULLs and many rare ones.
    rows = [(1,)] * 5000 + [(2,)] * 2000 + [(None,)] * 1000 + [(i,) for i in range(100, 2100)]
    lines = spark.createDataFrame(rows, "ProductID BIGINT").repartition(4)
    found = estimates.approx_top_products({"order_detail": lines}, min_share=0.1, tracked=64)
    hits = {r["ProductID"]: r["est_lines"] for r in found.collect()}
    assert set(hits) == {1, 2}
    assert abs(hits[1] - 5000) <= 10000 / 16 and abs(hits[2] - 2000) <= 10000 / 16
    assert estimates.approx_top_products({"order_detail": lines.limit(0)}).collect() == []


def test_stratified_sample_sizes_and_determinism(spark, sf_dir):
    a = jobs.stratified_line_sample(spark, sf_dir)
    b = jobs.stratified_line_sample(spark, sf_dir)
    rows_a = sorted(r["SalesOrderDetailID"] for r in a.collect())
    assert rows_a == sorted(r["SalesOrderDetailID"] for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    con = duck_over(sf_dir)
    latest = reference_sql("latest_order_lines")
    sizes = dict(
        con.sql(
            f"SELECT h.TerritoryID, COUNT(*) FROM ({latest}) l LEFT JOIN order_header h "
            "ON h.SalesOrderID = l.SalesOrderID GROUP BY 1"
        ).fetchall()
    )
    got = {r["stratum"]: r["n"] for r in a.groupBy("stratum").agg(F.count("*").alias("n")).collect()}
    assert got == {s: math.ceil(0.01 * n) for s, n in sizes.items()}
    population = {
        r[0]: r[1]
        for r in con.sql(
            f"SELECT l.SalesOrderDetailID, h.TerritoryID FROM ({latest}) l LEFT JOIN order_header h "
            "ON h.SalesOrderID = l.SalesOrderID"
        ).fetchall()
    }
    for r in a.select("SalesOrderDetailID", "stratum").collect():
        assert population[r[0]] == r[1]


def test_stratified_sample_raises_thresholds_for_small_strata(spark):
    # Stratum 'a' has 3 rows (sample 1), 'b' has 1000 rows (sample 10), NULL 50 (sample 1).
    rows = [("a", i) for i in range(3)] + [("b", 100 + i) for i in range(1000)] + [(None, 5000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "s STRING, id BIGINT")
    got = stratified_sample(df, "s", "id", 0.01, seed=7)
    counts = {r["s"]: r["n"] for r in got.groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 1, "b": 10, None: 1}
    other = {r["id"] for r in stratified_sample(df, "s", "id", 0.01, seed=8).collect()}
    assert {r["id"] for r in got.collect()} != other
