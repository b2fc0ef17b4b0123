"""Predictive queries judged on held-out data against simple baselines, and the
exploratory ones on their structure and on made-up anomalies."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans.sql import reference_sql
from tests.conftest import duck_over


def _auc(scores: list[tuple[float, int]]) -> float:
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect

    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_forecast_beats_seasonal_naive(spark, sf_dir):
    con = duck_over(sf_dir)
    latest = reference_sql("latest_order_lines")
    monthly = con.sql(
        f"SELECT l.ProductID, strftime(h.OrderDate, '%Y-%m') AS m, SUM(l.OrderQty) AS q FROM ({latest}) l "
        "JOIN order_header h ON h.SalesOrderID = l.SalesOrderID GROUP BY 1, 2"
    ).fetchall()
    qty = {(p, m): float(q) for p, m, q in monthly}
    before = {}
    for (p, m), q in qty.items():
        if m < "2024-10" and m >= "2021-01":
            before[p] = before.get(p, 0.0) + q
    top = sorted(before, key=lambda p: (-before[p], p))[:100]
    got = {(r["ProductID"], r["month"]): r["forecast"] for r in jobs.demand_forecast_product_month(spark, sf_dir).collect()}
    months = ["2024-10", "2024-11", "2024-12"]
    sold = {p for p, _ in qty}
    assert {p for p, _ in got} == sold
    assert all(v >= 0 for v in got.values())
    ours = sum(abs(got[(p, m)] - qty.get((p, m), 0.0)) for p in top for m in months)
    naive = sum(abs(qty.get((p, m.replace("2024", "2023")), 0.0) - qty.get((p, m), 0.0)) for p in top for m in months)
    assert ours <= naive, (ours, naive)


def test_churn_beats_order_count(spark, sf_dir):
    con = duck_over(sf_dir)
    rows = con.sql(
        """
        WITH o AS (SELECT h.* FROM order_header h WHERE h.CustomerID IS NOT NULL
                   AND EXISTS (SELECT 1 FROM order_detail d WHERE d.SalesOrderID = h.SalesOrderID))
        SELECT CustomerID,
               COUNT(*) FILTER (WHERE OrderDate < TIMESTAMP '2024-07-01') AS n_before,
               COUNT(*) FILTER (WHERE OrderDate >= TIMESTAMP '2024-07-01' AND OrderDate < TIMESTAMP '2025-01-01') AS n_after
        FROM o GROUP BY 1 HAVING COUNT(*) FILTER (WHERE OrderDate < TIMESTAMP '2024-07-01') > 0
        """
    ).fetchall()
    label = {c: int(after == 0) for c, _, after in rows}
    got = {r["CustomerID"]: r["churn_score"] for r in jobs.customer_churn_model(spark, sf_dir).collect()}
    assert set(got) == set(label)
    assert all(0.0 <= s <= 1.0 for s in got.values())
    ours = _auc([(got[c], label[c]) for c in label])
    baseline = _auc([(-float(n), label[c]) for c, n, _ in rows])
    assert ours >= baseline, (ours, baseline)


def test_anomalies_on_extracts_are_a_small_share(spark, sf_dir):
    out = jobs.order_line_anomalies(spark, sf_dir)
    n = spark.read.parquet(f"{sf_dir}/order_detail.parquet").count()
    k = out.count()
    assert 0 < k < 0.1 * n
    assert out.where(F.size("reasons") == 0).count() == 0


def test_segments_cover_customers_once(spark, sf_dir):
    out = jobs.customer_segments_clustering(spark, sf_dir)
    rows = out.collect()
    ids = [r["CustomerID"] for r in rows]
    assert len(ids) == len(set(ids))
    want = duck_over(sf_dir).sql(
        f"SELECT COUNT(DISTINCT h.CustomerID) FROM ({reference_sql('latest_order_lines')}) l "
        "JOIN order_header h ON h.SalesOrderID = l.SalesOrderID WHERE h.CustomerID IS NOT NULL"
    ).fetchall()[0][0]
    assert len(ids) == want
    assert {r["segment"] for r in rows} == set(range(5))
    again = {r["CustomerID"]: r["segment"] for r in jobs.customer_segments_clustering(spark, sf_dir).collect()}
    assert again == {r["CustomerID"]: r["segment"] for r in rows}
