"""Reports and line-version queries against their reference SQL."""

from __future__ import annotations

import re

import pytest

from lodestar import jobs
from lodestar.operators import shares
from lodestar.plans.sql import reference_sql
from lodestar.sources.tables import read_source
from tests.compare import assert_same_rows
from tests.conftest import duck_over, duck_with_star

REPORTS = [
    "dedupe_order_lines",
    "latest_order_lines",
    "product_basket_pairs",
    "customer_repeat_gap",
    "customer_lifetime_value",
    "customer_rfm_segments",
    "customer_cohort_retention",
    "customers_without_orders",
    "products_never_sold",
    "territory_sales_share",
    "discount_impact",
    "product_price_history",
    "order_size_distribution",
    "salesperson_quota_attainment",
    "late_line_report",
    "sales_by_territory_month",
    "sales_by_category",
    "top_products_by_revenue",
    "salesperson_performance",
    "monthly_revenue_running_total",
    "yoy_growth_by_territory",
    "department_shift_sales",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck_with_star(spark, sf_dir), reference_sql(name))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_channel_profit_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck_over(folder)
    con.execute(f"CREATE VIEW product_cost AS SELECT * FROM read_parquet('{folder}/product_cost.parquet')")
    assert_same_rows(jobs.channel_profit(spark, folder), con, reference_sql("channel_profit"))


@pytest.mark.parametrize("name", ["latest_order_lines", "customer_repeat_gap", "customer_rfm_segments", "product_basket_pairs"])
def test_report_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck_with_star(spark, odd_dir), reference_sql(name))


@pytest.mark.parametrize("name", ["product_basket_pairs", "sales_by_category"])
def test_orders_are_dealt_to_tasks_of_bounded_size(spark, sf_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 500)
    tasks = read_source(spark, sf_dir, "order_detail").count() // 500 + 1
    getattr(jobs, name)(spark, sf_dir).explain()
    assert tasks > 8 and re.search(rf"hashpartitioning\(\w+#\d+L, {tasks}\)", capsys.readouterr().out)
