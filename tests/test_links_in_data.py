"""Queries that find matching names, periods, references and sequences, against plain
loops over small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodestar.operators.intervals import left_period_lookup
from lodestar.plans import estimates, history, quality, reports, star
from lodestar.sources.tables import read_sources


def _groups(name: str) -> set[str]:
    return {name[i : i + 3] for i in range(len(name) - 2)}


def test_values_of_a_large_column_stay_spread_when_references_are_sought(spark, small_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to broadcast
    try:
        plan = quality.discover_references(read_sources(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert re.search(r"BroadcastHashJoin \[source#\d+\], \[target#\d+\]", plan)


def test_period_lookup_equals_plain_search(spark):
    rng, day = random.Random(2), dt.datetime(2020, 1, 1)
    times = [None, *(day + dt.timedelta(days=rng.randint(0, 2000), microseconds=1) for _ in range(200))]
    asked = [(rng.choice([1, 2, 3, None]), rng.choice(times)) for _ in range(400)]
    ends = [None, *sorted(day + dt.timedelta(days=rng.randint(-900, 2900)) for _ in range(9)), None]
    periods = [(key, a, b, i) for key in (1, 2) for i, (a, b) in enumerate(zip(ends, ends[1:])) if key == 1 or i % 2]
    left = spark.createDataFrame(asked, "key INT, at TIMESTAMP_NTZ")
    right = spark.createDataFrame(periods, "r_key INT, begin TIMESTAMP_NTZ, end TIMESTAMP_NTZ, n INT")
    for days in (30, 366):
        got = left_period_lookup(left, right, "key", "r_key", "at", "begin", "end", slot_days=days).select("key", "at", "n").collect()
        want = [(k, t, next((n for r, a, b, n in periods if t and r == k and (a is None or a <= t) and (b is None or t < b)), None)) for k, t in asked]
        assert Counter(map(tuple, got)) == Counter(want)
    assert left_period_lookup(left.limit(0), right, "key", "r_key", "at", "begin", "end").isEmpty()


def test_facts_have_the_name_of_their_date(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    names = defaultdict(list)
    for r in history.customer_history(src).collect():
        names[r.customer_id].append(r)
    got = history.fact_with_names_at_sale(src).collect()
    for r in got:
        valid = [
            n.full_name for n in names[r.customer_id]
            if r.order_date and (n.valid_from is None or n.valid_from <= r.order_date) and (n.valid_to is None or r.order_date < n.valid_to)
        ]
        assert [r.customer_name] == (valid or [None])
    fact = star.fact_sales(src).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(map(tuple, fact))


def test_references_equal_set_comparisons(spark, odd_dir):
    src, columns = read_sources(spark, odd_dir), {}
    for name in src:
        ids = [c for c, kind in src[name].dtypes if kind == "bigint"]
        for c, values in zip(ids, zip(*src[name].select(ids).collect())):
            columns[f"{name}.{c}"] = values
    want = set()
    for (a, values), (b, keys) in itertools.permutations(columns.items(), 2):
        filled, known = [v for v in values if v is not None], set(keys)
        matched = sum(v in known for v in filled)
        if None not in known and len(known) == len(keys) and filled and matched >= 0.9 * len(filled):
            want.add((a, b, len(filled), matched, len(keys), len(known & set(filled))))
    got = {tuple(r) for r in quality.discover_references(src).collect()}
    assert got == want and ("order_detail.SalesOrderID", "order_header.SalesOrderID") in {r[:2] for r in got}


def test_paths_equal_plain_counts(spark):
    rng, rows = random.Random(3), []
    for customer in range(60):
        for _ in range(rng.randint(1, 15)):
            rows.append((len(rows), customer, rng.randint(0, 9), dt.datetime(2024, 1, 1 + rng.randint(0, 9))))
    table = spark.createDataFrame(rows, "SalesOrderID LONG, CustomerID LONG, ProductID LONG, OrderDate TIMESTAMP_NTZ")
    lines = table.select("SalesOrderID", "ProductID", F.col("SalesOrderID").alias("SalesOrderDetailID"), F.col("OrderDate").alias("ModifiedDate"))
    followers = defaultdict(set)
    for _, customer, own in ((k, k, list(g)) for k, g in itertools.groupby(sorted(rows, key=lambda r: r[1]), key=lambda r: r[1])):
        for n in (2, 3):
            for path in itertools.product(own, repeat=n):
                if all(a[3] < b[3] for a, b in zip(path, path[1:])):
                    followers[tuple([p[2] for p in path] + [None] * (3 - n))].add(customer)
    got = reports.product_purchase_paths({"order_detail": lines.union(lines), "order_header": table}, 0.1).collect()
    assert {tuple(r)[:3]: r.customers for r in got} == {p: len(c) for p, c in followers.items() if len(c) >= 6}
    assert all(r.share == r.customers / 60 for r in got)


def test_estimated_customers_of_two_months(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    active = defaultdict(set)
    for customer, date in src["order_header"].select("CustomerID", "OrderDate").collect():
        active[f"{date:%Y-%m}"].add(customer)
    got = estimates.new_and_returning_customers(estimates.customer_sketches(src)).collect()
    assert {(r[0], r[1]) for r in got} == set(itertools.combinations(sorted(active), 2))
    for r in got:
        a, b = active[r[0]], active[r[1]]
        assert all(abs(n - len(s)) <= 0.05 * len(a | b) for n, s in zip(tuple(r)[2:], (a & b, b - a, a - b)))
