"""Warehouse refresh jobs for the sales star.

Targets are existing tables in a Spark database (``create_star_tables`` creates them
when missing).  Every job computes its results and writes them completely, as new
versions, before it touches a target; publishing then points each target at its version,
keeping the table definitions.  A failing source, model or publish therefore leaves every
target as it was.  So do sources whose columns differ from their declared schemas: the
load stops before it writes anything.  People who asked to be erased
(``lodestar.plans.erasure``) are left out of every load.

The names of ``refresh_star``'s versions tell its run.  When a run stops midway (a lost
driver, a killed job), a call with the same run id keeps what it had staged, and publishes
only what is still unpublished, so the warehouse ends as after one clean refresh.  Once a
run has finished, a call with its id starts afresh, so a scheduler may always use one id.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lodestar.plans import star
from lodestar.plans.erasure import without_erased
from lodestar.plans.quality import assert_source_schemas
from lodestar.sinks.jdbc import replace_at_once
from lodestar.sinks.tables import find_versions, is_published, publish, replace_contents, stage_contents

Sources = Mapping[str, DataFrame]
StepHook = Callable[[str, str], None]

FACT = "fact_sales"
STAR_TABLES: tuple[str, ...] = star.DIMENSIONS + (FACT,)

# Definitions of the star's warehouse tables.
STAR_DDL: dict[str, str] = {
    "dim_customer": "customer_id BIGINT, person_id BIGINT, firstname STRING, middlename STRING, "
    "lastname STRING, full_name STRING, person_description STRING",
    "dim_employee": "employee_id BIGINT, firstname STRING, middlename STRING, lastname STRING, "
    "full_name STRING, person_description STRING",
    "dim_product": "product_id BIGINT, product STRING, color STRING",
    "dim_department": "department_id BIGINT, department STRING, group_name STRING, department_description STRING",
    "dim_shift": "shift_id BIGINT, shift STRING, start_shift STRING, end_shift STRING",
    "dim_territory": "territory_id BIGINT, territory STRING, country STRING, continent STRING",
    "fact_sales": "order_id BIGINT, product_id BIGINT, order_date TIMESTAMP_NTZ, customer_id BIGINT, "
    "employee_id BIGINT, total_value DECIMAL(38,6), quantity INT, department_id BIGINT, shift_id BIGINT, "
    "territory_id BIGINT, product_subcategory_id BIGINT, product_category_id BIGINT",
}

MODELS: dict[str, Callable[[Sources], DataFrame]] = {**star.DIMENSION_MODELS, FACT: star.fact_sales}

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def create_star_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the seven star tables when they do not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, ddl in STAR_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet")


def table_counts(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    rows = [(t, spark.table(f"{database}.{t}").count()) for t in tables]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def refresh_dimensions(
    spark: SparkSession,
    src: Sources,
    database: str,
    only: Iterable[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Replace the contents of the selected dimensions (default: all six).

    The selection is validated before anything is written; unselected dimensions
    are untouched.  Up to ``parallelism`` dimensions are staged at the same time,
    and none is published before all are staged.  Returns (table_name, row_count)
    of each refreshed table.
    """
    chosen = list(star.DIMENSIONS if only is None else only)
    unknown = sorted(set(chosen) - set(star.DIMENSIONS))
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; choose among {list(star.DIMENSIONS)}")
    assert_source_schemas(spark, src)
    src, staged = without_erased(spark, src, database), {}

    def stage_one(t: str) -> None:
        staged[t] = stage_contents(spark, f"{database}.{t}", MODELS[t](src))

    _run_all(stage_one, chosen, parallelism)
    for t in chosen:
        publish(spark, f"{database}.{t}", staged[t])
    return table_counts(spark, database, chosen)


def refresh_facts(spark: SparkSession, src: Sources, database: str) -> DataFrame:
    """Reload the sales fact; reruns give the same table, and a failed run keeps the
    previous rows.  Returns the table as read back."""
    assert_source_schemas(spark, src)
    replace_contents(spark, f"{database}.{FACT}", star.fact_sales(src))
    return spark.table(f"{database}.{FACT}")


def load_star_to_database(
    spark: SparkSession, src: Sources, url: str, options: Mapping[str, str] | None = None, staging_suffix: str = "_staging"
) -> None:
    """Replace the rows of the star's seven tables in a relational database.

    Each table needs a staging table of the same definition, named with the suffix.  Tables
    change one by one, each at once, and the fact last: a failure stops the load before it.
    """
    assert_source_schemas(spark, src)
    for t in (*star.DIMENSIONS, FACT):
        replace_at_once(MODELS[t](src), url, t, f"{t}{staging_suffix}", options)


def _run_all(step: Callable[[str], None], tables: list[str], parallelism: int) -> None:
    """Run ``step`` for every table, up to ``parallelism`` at a time; the first
    failure is raised once all started steps have ended."""
    if parallelism <= 1 or len(tables) <= 1:
        for t in tables:
            step(t)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(step, t) for t in tables]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e


def _unfinished(spark: SparkSession, database: str, run_id: str) -> tuple[str, dict[str, str]]:
    """The name of the run to go on with, and the versions that it has staged by table.
    Runs of one id are numbered; publishing the fact finishes one."""
    tag = hashlib.sha256(run_id.encode()).hexdigest()[:12]
    found: dict[int, dict[str, str]] = {}
    for version in find_versions(spark, database, f"__{tag}_"):
        table, rest = version.split(".")[1].split("__")
        found.setdefault(int(rest.split("_")[1]), {})[table] = version
    number = max(found, default=1)
    staged = found.get(number, {})
    if FACT in staged and is_published(spark, staged[FACT]):
        number, staged = number + 1, {}
    return f"{tag}_{number}", staged


def refresh_star(
    spark: SparkSession,
    src: Sources,
    database: str,
    on_step: StepHook | None = None,
    parallelism: int = 4,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the six dimensions and the sales fact.

    Order: stage all seven results, publish the six dimensions, then the fact; any
    failure stops the run before the fact is published.  A scheduler that repeats a
    stopped run passes the same ``run_id``: what that run finished is not done again
    (see the module docstring).  ``on_step(event, table)``
    is called after each staged or published table, for progress reporting.
    Up to ``parallelism`` tables are staged, and dimensions published, at the same
    time (concurrent Spark jobs), so small dimensions overlap with the fact.
    Returns (table_name, row_count) of the seven tables after the run.
    """
    assert_source_schemas(spark, src)
    src = without_erased(spark, src, database)
    run, staged = _unfinished(spark, database, run_id or uuid.uuid4().hex)
    published = {t for t, version in staged.items() if is_published(spark, version)}
    hook = on_step or (lambda event, table: None)

    def stage_one(t: str) -> None:
        staged[t] = stage_contents(spark, f"{database}.{t}", MODELS[t](src), run)
        hook("staged", t)

    def publish_one(t: str) -> None:
        publish(spark, f"{database}.{t}", staged[t])
        hook("published", t)

    # The fact first: it is the longest job, and the dimensions fill in around it.
    _run_all(stage_one, [t for t in (FACT, *star.DIMENSIONS) if t not in staged], parallelism)
    _run_all(publish_one, [t for t in star.DIMENSIONS if t not in published], parallelism)
    publish_one(FACT)
    return table_counts(spark, database, STAR_TABLES)
