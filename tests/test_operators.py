"""Operator-level properties: lookup joins, versions and global ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodestar.operators.joins import left_lookup
from lodestar.operators.versions import latest_in_place, latest_per_key
from lodestar.plans.merges import look_up, merge_newer, without


def test_null_keys_spread_over_partitions_and_never_match(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # A third of the left rows carry a NULL key.
        left = spark.createDataFrame([(i, None if i % 3 == 0 else i % 50) for i in range(3000)], "id BIGINT, k BIGINT")
        right = spark.createDataFrame([(k, f"v{k}") for k in range(40)], "rk BIGINT, v STRING")
        out = left_lookup(left, right, "k", "rk", broadcast=False)
        nulls = out.where(F.col("k").isNull())
        assert nulls.where(F.col("v").isNotNull()).count() == 0
        assert nulls.select(F.spark_partition_id()).distinct().count() > 1
        got = sorted(tuple(r) for r in out.select("id", "k", "v").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    want = sorted(tuple(r) for r in left_lookup(left, right, "k", "rk", broadcast=True).select("id", "k", "v").collect())
    assert got == want and len(got) == 3000


def test_latest_per_key_and_merge(spark):
    t = dt.datetime
    rows = [(1, t(2024, 1, 1), "a"), (1, t(2024, 2, 1), "b"), (2, t(2024, 1, 1), "c")]
    df = spark.createDataFrame(rows, "k BIGINT, m TIMESTAMP_NTZ, v STRING")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], "m").collect()) == [(1, t(2024, 2, 1), "b"), (2, t(2024, 1, 1), "c")]
    target = latest_per_key(df, ["k"], "m")
    # An older version of key 1 arrives late and must not win; key 3 is new.
    batch = spark.createDataFrame([(1, t(2023, 1, 1), "old"), (3, t(2024, 3, 1), "d"), (2, t(2024, 5, 1), "e")], df.schema)
    merged = sorted(tuple(r) for r in merge_newer(target, batch, "k", "m").collect())
    assert merged == [(1, t(2024, 2, 1), "b"), (2, t(2024, 5, 1), "e"), (3, t(2024, 3, 1), "d")]


def test_rows_that_do_not_change_stay_where_they_are(spark):
    t = dt.datetime
    keys = [(i * 37) % 101 for i in range(1, 101)]
    df = spark.createDataFrame([(k, t(2024, 1, 1), "a") for k in [*keys, keys[0]]], "k BIGINT, m TIMESTAMP_NTZ, v STRING").coalesce(1)
    latest = latest_in_place(df, ["k"], "m")
    assert [r.k for r in latest.collect()] == [*keys[1:], keys[0]]
    batch = spark.createDataFrame([(keys[5], t(2024, 2, 1), "b"), (keys[6], t(2023, 1, 1), "b")], df.schema).coalesce(1)
    merged = [(r.k, r.v) for r in merge_newer(df.limit(100).coalesce(1), batch, "k", "m").collect()]
    assert merged == [(k, "a") for k in keys if k != keys[5]] + [(keys[5], "b")]


def test_rows_to_keep_are_not_shuffled_for_the_few_to_drop(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ids = [(i * 37) % 101 for i in range(1, 101)]
        rows = spark.createDataFrame([(i,) for i in ids], "line_id BIGINT").coalesce(1)
        kept = without(rows, spark.createDataFrame([(ids[3],)], "line_id BIGINT")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r.line_id for r in kept] == [i for i in ids if i != ids[3]]


def test_missing_keys_and_versions_in_merges(spark):
    t = dt.datetime
    target = spark.createDataFrame([(None, t(2024, 1, 1), "a"), (1, None, "a"), (2, t(2024, 1, 1), "a")], "k BIGINT, m TIMESTAMP_NTZ, v STRING")
    batch = spark.createDataFrame([(None, t(2024, 2, 1), "b"), (None, None, "c"), (1, t(2024, 2, 1), "b"), (2, None, "b")], target.schema)
    merged = sorted((str(r.k), r.v) for r in merge_newer(target, batch, "k", "m").collect())
    assert merged == [("1", "a"), ("2", "a"), ("None", "a"), ("None", "b")]


def test_project_resolves_names_case_insensitively(spark):
    import pytest

    from lodestar.operators.columns import project

    df = spark.createDataFrame([(1, "Europe")], "TerritoryID BIGINT, `Group` STRING")
    assert project(df, {"territoryid": "territory_id", "GROUP": "continent"}).collect()[0].asDict() == {
        "territory_id": 1,
        "continent": "Europe",
    }
    with pytest.raises(ValueError, match="Missing"):
        project(df, {"Missing": "x"})


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from lodestar.operators.joins import estimated_row_bytes, fits_broadcast

    df = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "k BIGINT, v STRING")
    assert estimated_row_bytes(df) == 16 + 8 + 32
    assert fits_broadcast(df) and not fits_broadcast(df, max_rows=99)
    spark.conf.set("lodestar.broadcast.maxBytes", str(56 * 50))
    try:
        assert not fits_broadcast(df)
    finally:
        spark.conf.unset("lodestar.broadcast.maxBytes")


def test_a_merge_reads_the_keys_of_its_target_once(spark):
    target = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c")], "k INT, m INT, v STRING")
    batch = spark.createDataFrame([(1, 6, "A"), (2, 4, "B"), (4, 1, "D")], "k INT, m INT, v STRING")
    met = look_up(target, batch, "k", "m", "v")
    assert sorted((r.k, r.v, r._replaced) for r in met.collect()) == [(1, "a", True), (2, "b", False)]
    merged = merge_newer(target, batch, "k", "m", met)
    assert sorted(map(tuple, merged.collect())) == [(1, 6, "A"), (2, 5, "b"), (3, 5, "c"), (4, 1, "D")]
    assert "Join" not in met._jdf.queryExecution().optimizedPlan().toString()  # found already
