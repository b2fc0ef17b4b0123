"""Data-quality audits against reference SQL, and schema checks on drifted files."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestar import jobs
from lodestar.plans import loads, quality
from lodestar.plans.sql import reference_sql
from lodestar.sources.tables import read_sources
from tests.compare import assert_same_rows
from tests.conftest import duck_with_star

AUDITS = [
    "orphan_key_report",
    "header_line_consistency",
    "fact_fanout_audit",
    "reconcile_line_totals",
    "null_profile",
    "quarantine_order_lines",
    "star_key_coverage",
]


@pytest.mark.parametrize("name", AUDITS)
def test_audit_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck_with_star(spark, sf_dir), reference_sql(name))


@pytest.mark.parametrize("name", ["quarantine_order_lines", "null_profile", "orphan_key_report", "star_key_coverage"])
def test_audit_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck_with_star(spark, odd_dir), reference_sql(name))


def test_audits_list_empty_tables(spark, small_dir):
    src = {name: df.limit(0) for name, df in read_sources(spark, small_dir).items()}
    profile = quality.null_profile(src).collect()
    assert len(profile) == sum(len(df.columns) for df in src.values())
    assert all((r["rows"], r["nulls"], r["distinct_values"]) == (0, 0, 0) for r in profile)
    assert {r["blanks"] for r in profile if r["column_name"] in ("FirstName", "PersonID")} == {0, None}
    references = quality.orphan_key_report(src).collect()
    assert len(references) == len(quality.REFERENCES) and all(r["checked_rows"] == r["orphan_rows"] == 0 for r in references)


def test_quarantine_keeps_every_row_once(spark, odd_dir):
    df = jobs.quarantine_order_lines(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/order_detail.parquet")
    assert df.count() == src.count()
    assert df.drop("reason").exceptAll(src).count() == 0


def test_schema_check_passes_on_extracts(spark, sf_dir):
    rows = jobs.source_schema_check(spark, sf_dir).collect()
    assert rows and all(r["status"] == "ok" for r in rows)
    quality.assert_source_schemas(spark, read_sources(spark, sf_dir))


def test_schema_check_reports_drift(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="drift-")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != "work_shift.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    # A made-up drifted extract: ShiftID as text, EndTime missing, one extra column.
    spark.createDataFrame(
        [("1", "Day", "06:00:00", None, 7)],
        "ShiftID STRING, Name STRING, StartTime STRING, ModifiedDate TIMESTAMP_NTZ, Extra INT",
    ).write.parquet(os.path.join(folder, "work_shift.parquet"))
    rows = {
        (r["table_name"], r["column_name"]): (r["expected_type"], r["found_type"], r["status"])
        for r in jobs.source_schema_check(spark, folder).collect()
    }
    assert rows[("work_shift", "ShiftID")] == ("bigint", "string", "type_mismatch")
    assert rows[("work_shift", "EndTime")] == ("string", None, "missing")
    assert rows[("work_shift", "Extra")] == (None, "int", "extra")
    assert rows[("work_shift", "Name")][2] == "ok"
    with pytest.raises(ValueError, match="work_shift.ShiftID"):
        loads.refresh_star(spark, read_sources(spark, folder), "never_reached", folder)


def test_quarantine_routes_rows_to_two_tables(spark, odd_dir, tmp_path):
    spark.sql(f"CREATE DATABASE routed LOCATION '{tmp_path}/db'")
    checked = jobs.quarantine_order_lines(spark, odd_dir)
    everything = checked.count()
    for rows in (checked, checked.where("reason IS NULL")):  # the second run has nothing to quarantine
        quality.route_quarantine(spark, rows, "routed.clean", "routed.refused")
        clean, refused = spark.table("routed.clean"), spark.table("routed.refused")
        assert clean.columns == checked.columns[:-1]
        assert clean.exceptAll(checked.where("reason IS NULL").drop("reason")).isEmpty()
        assert refused.where("reason IS NULL").isEmpty()
        assert clean.count() + refused.count() == (everything if rows is checked else clean.count())
