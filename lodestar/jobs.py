"""Runnable jobs: each takes a SparkSession and the folder holding the source
extracts (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the functions they wrap
take source DataFrames and can run over any other source as well.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lodestar.config import scratch_path
from lodestar.plans import cube, estimates, history, lines, models, people, quality, recommend, reports, star
from lodestar.sources.tables import read_sources

Job = Callable[[SparkSession, str], DataFrame]


def _over_extracts(model: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Job:
    """``model`` as a job that reads its sources from a folder."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return model(read_sources(spark, source_dir))

    job.__name__, job.__doc__ = model.__name__, model.__doc__
    return job


dim_customer = _over_extracts(star.dim_customer)
dim_employee = _over_extracts(star.dim_employee)
dim_product = _over_extracts(star.dim_product)
dim_department = _over_extracts(star.dim_department)
dim_shift = _over_extracts(star.dim_shift)
dim_territory = _over_extracts(star.dim_territory)
fact_sales = _over_extracts(star.fact_sales)
fact_sales_dated_department = _over_extracts(star.fact_sales_dated_department)
sales_wide = _over_extracts(star.sales_wide)
dedupe_order_lines = _over_extracts(lines.dedupe_order_lines)
latest_order_lines = _over_extracts(lines.latest_order_lines)
product_basket_pairs = _over_extracts(reports.product_basket_pairs)
customer_repeat_gap = _over_extracts(reports.customer_repeat_gap)
customer_lifetime_value = _over_extracts(reports.customer_lifetime_value)
customer_rfm_segments = _over_extracts(reports.customer_rfm_segments)
customer_cohort_retention = _over_extracts(reports.customer_cohort_retention)
customers_without_orders = _over_extracts(reports.customers_without_orders)
products_never_sold = _over_extracts(reports.products_never_sold)
territory_sales_share = _over_extracts(reports.territory_sales_share)
discount_impact = _over_extracts(reports.discount_impact)
product_price_history = _over_extracts(reports.product_price_history)
order_size_distribution = _over_extracts(reports.order_size_distribution)
salesperson_quota_attainment = _over_extracts(reports.salesperson_quota_attainment)
late_line_report = _over_extracts(reports.late_line_report)
sales_by_territory_month = _over_extracts(reports.sales_by_territory_month)
sales_by_category = _over_extracts(reports.sales_by_category)
top_products_by_revenue = _over_extracts(reports.top_products_by_revenue)
salesperson_performance = _over_extracts(reports.salesperson_performance)
monthly_revenue_running_total = _over_extracts(reports.monthly_revenue_running_total)
yoy_growth_by_territory = _over_extracts(reports.yoy_growth_by_territory)
department_shift_sales = _over_extracts(reports.department_shift_sales)
orphan_key_report = _over_extracts(quality.orphan_key_report)
header_line_consistency = _over_extracts(quality.header_line_consistency)
fact_fanout_audit = _over_extracts(quality.fact_fanout_audit)
reconcile_line_totals = _over_extracts(quality.reconcile_line_totals)
null_profile = _over_extracts(quality.null_profile)
quarantine_order_lines = _over_extracts(quality.quarantine_order_lines)
approx_distinct_customers_by_month = _over_extracts(estimates.approx_distinct_customers_by_month)
approx_line_total_quantiles = _over_extracts(estimates.approx_line_total_quantiles)
approx_top_products = _over_extracts(estimates.approx_top_products)
stratified_line_sample = _over_extracts(estimates.stratified_line_sample)
employee_reporting_levels = _over_extracts(people.employee_reporting_levels)
manager_rollup_sales = _over_extracts(people.manager_rollup_sales)
person_duplicate_groups = _over_extracts(people.person_duplicate_groups)
source_schema_check = quality.source_schema_check
demand_forecast_product_month = _over_extracts(models.demand_forecast_product_month)
customer_churn_model = _over_extracts(models.customer_churn_model)
order_line_anomalies = _over_extracts(models.order_line_anomalies)
customer_segments_clustering = _over_extracts(models.customer_segments_clustering)
star_key_coverage = _over_extracts(quality.star_key_coverage)
sales_cube = _over_extracts(cube.sales_cube)
recommend_products = _over_extracts(recommend.recommend_products)
similar_people = _over_extracts(people.similar_people)
fact_with_names_at_sale = _over_extracts(history.fact_with_names_at_sale)
channel_profit = _over_extracts(reports.channel_profit)
product_purchase_paths = _over_extracts(reports.product_purchase_paths)
discover_references = _over_extracts(quality.discover_references)


def new_and_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a sketch of each month's customers, and compares all months by these."""
    folder = scratch_path(spark, "customer-sketches")
    estimates.customer_sketches(read_sources(spark, source_dir)).write.parquet(folder)
    return estimates.new_and_returning_customers(spark.read.parquet(folder))
