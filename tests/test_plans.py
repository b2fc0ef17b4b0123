"""Plan shape: no query plans a Cartesian product or nested-loop join, none uses a
row-at-a-time Python UDF, and the star models run entirely in the JVM."""

from __future__ import annotations

import pytest

from lodestar import jobs

PLANNED = [
    "dim_customer", "dim_employee", "dim_product", "fact_sales", "fact_sales_dated_department", "sales_wide",
    "latest_order_lines", "dedupe_order_lines", "product_basket_pairs", "customer_repeat_gap",
    "customer_lifetime_value", "customer_cohort_retention", "territory_sales_share", "order_size_distribution",
    "salesperson_quota_attainment", "sales_by_territory_month", "top_products_by_revenue",
    "salesperson_performance", "yoy_growth_by_territory", "orphan_key_report", "header_line_consistency",
    "fact_fanout_audit", "reconcile_line_totals", "null_profile", "quarantine_order_lines", "star_key_coverage",
    "approx_distinct_customers_by_month", "approx_line_total_quantiles", "person_duplicate_groups",
]
JVM_ONLY = ["dim_customer", "dim_employee", "dim_product", "dim_department", "dim_shift", "dim_territory", "fact_sales", "sales_wide"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_or_row_udf(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", JVM_ONLY)
def test_star_models_run_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dimensions_keep_driving_row_counts(spark, sf_dir):
    for name, table in (("dim_customer", "sales_customer"), ("dim_employee", "hr_employee"), ("dim_product", "product")):
        assert getattr(jobs, name)(spark, sf_dir).count() == spark.read.parquet(f"{sf_dir}/{table}.parquet").count()
