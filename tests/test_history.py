"""Customer histories, change feeds and the sales cube, on rows worked out by hand and by their laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans import changes, cube, history, star
from lodestar.plans.cube import KEYS
from lodestar.sources.tables import read_sources

PERSON = "BusinessEntityID BIGINT, FirstName STRING, MiddleName STRING, LastName STRING, ModifiedDate TIMESTAMP_NTZ"


def _day(n):
    return dt.datetime(2024, 1, n)


def _sources(spark, person, archive, customers=((1, 10), (2, 20), (3, None)), moved=1):
    return {
        "sales_customer": spark.createDataFrame([(*c, _day(moved)) for c in customers], "CustomerID BIGINT, PersonID BIGINT, ModifiedDate TIMESTAMP_NTZ"),
        "person": spark.createDataFrame(person, PERSON),
        "person_archive": spark.createDataFrame(archive, PERSON),
    }


def _rows(df):
    return sorted(((r.customer_id, r.lastname, r.valid_from, r.valid_to) for r in df.collect()), key=str)


def test_history_follows_names(spark):
    # Made-up people: Ann is Low, then High, then Low again; a change without a new name adds no row.
    low = [(10, "Ann", None, "Low", _day(1)), (10, "Ann", "", "Low", _day(2))]
    archive = [*low, (10, "Ann", None, "High", _day(3)), (20, "Bo", None, "Later", _day(9))]
    src = _sources(spark, [(10, "Ann", None, "Low", _day(4)), (20, "Bo", None, "Day", _day(1))], archive)
    want = [(1, "High", _day(3), _day(4)), (1, "Low", None, _day(3)), (1, "Low", _day(4), None), (2, "Day", None, None), (3, "", None, None)]
    assert _rows(history.customer_history(src)) == sorted(want, key=str)
    early = _sources(spark, [low[1], (20, "Bo", None, "Day", _day(1))], low[:1])
    grown = history.updated_history(history.customer_history(early), src)
    assert _rows(grown) == sorted(want, key=str)
    assert _rows(history.updated_history(grown, src)) == sorted(want, key=str)


def test_history_of_customers_that_leave_move_or_get_their_name_late(spark):
    # Made-up people: customer 1 leaves, 2 moves to another person, 3's and 4's names come late, 5's person is removed.
    accounts = ((1, 10), (2, 20), (3, 30), (4, None), (5, 50))
    people = [(10, "A", "", "Leaver", _day(2)), (20, "B", "", "First", _day(9)), (50, "E", "", "Lost", _day(2))]
    stored = history.customer_history(_sources(spark, people, [], accounts))
    archive = [(30, "C", "", "Late", _day(3)), (21, "B", "", "Before", _day(4))]
    people = [(20, "B", "", "First", _day(9)), (21, "B", "", "Second", _day(5)), (30, "C", "", "Later", _day(6)), (40, "D", "", "New", _day(7))]
    src = _sources(spark, people, archive, ((2, 21), (3, 30), (4, 40), (5, 50)), moved=8)
    want = [
        (1, "Leaver", None, _day(20)), (2, "First", None, _day(8)), (2, "Second", _day(8), None),
        (3, "Late", None, _day(6)), (3, "Later", _day(6), None), (4, "New", None, None), (5, "Lost", None, _day(20)), (5, "", _day(20), None),
    ]
    grown = history.updated_history(stored, src, _day(20))
    assert _rows(grown) == sorted(want, key=str)
    assert _rows(history.updated_history(grown, src, _day(25))) == sorted(want, key=str)
    current = grown.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert sorted(current.collect()) == sorted(star.dim_customer(src).collect())


def test_current_rows_of_the_history_are_the_dimension(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    current = history.customer_history(src).where("valid_to IS NULL").drop("valid_from", "valid_to")
    dimension = star.dim_customer(src)
    assert current.exceptAll(dimension).isEmpty() and dimension.exceptAll(current).isEmpty()


def test_changes_turn_one_table_into_the_other(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id INT, name STRING")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d"), (4, "d")], "id INT, name STRING")
    found = sorted(tuple(r) for r in changes.table_changes(before, after).collect())
    assert found == [(1, "a", "removed"), (3, "C", "added"), (3, "c", "removed"), (4, "d", "added"), (4, "d", "added")]
    assert changes.table_changes(after, after).isEmpty()


def test_cube_equals_grouping_the_fact_at_each_level(spark, small_dir):
    cube = jobs.sales_cube(spark, small_dir).cache()
    fact = jobs.fact_sales(spark, small_dir)
    assert cube.select("time_level", "place_level", "product_level").distinct().count() == 36
    assert cube.select(*KEYS).distinct().count() == cube.count()
    figures = [F.sum("total_value"), F.sum("quantity"), F.countDistinct("order_id"), F.countDistinct("customer_id")]
    names = ["revenue", "quantity", "orders", "customers"]
    for time, place, product, columns in [
        ("all", "all", "all", []),
        ("year", "territory", "all", [F.year("order_date").alias("order_year"), "territory_id"]),
        ("all", "all", "subcategory", ["product_category_id", "product_subcategory_id"]),
    ]:
        want = fact.groupBy(*columns).agg(*[f.alias(n) for f, n in zip(figures, names)])
        got = cube.where((F.col("time_level") == time) & (F.col("place_level") == place) & (F.col("product_level") == product)).select(want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_cube_counts_orders_and_customers_apart_from_its_rows(spark, small_dir, monkeypatch):
    """Rows of the fact are counted where they are, in many shares, and never repeated for
    each level, which would make over a dozen rows of each."""
    monkeypatch.setattr(cube, "ROWS_PER_SHARE", 500)
    found = jobs.sales_cube(spark, small_dir)
    fact = jobs.fact_sales(spark, small_dir)
    total = found.where("time_level = 'all' AND place_level = 'all' AND product_level = 'all'").select("orders", "customers").first()
    assert tuple(total) == tuple(fact.agg(F.countDistinct("order_id"), F.countDistinct("customer_id")).first())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == len(cube.LEVELS)  # for the sums alone
