"""The history of customers' names: a changed name closes a customer's current row and
opens a new one, so a report can show the name that held at any time.

A row holds from ``valid_from`` (NULL: from the beginning) until just before ``valid_to``
(NULL: still).  The rows still valid are those of the customer dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.intervals import left_period_lookup
from lodestar.plans import star
from lodestar.plans.erasure import without_erased
from lodestar.sinks.tables import replace_contents

Sources = Mapping[str, DataFrame]

HISTORY_DDL = (
    "customer_id BIGINT, person_id BIGINT, firstname STRING, middlename STRING, lastname STRING, full_name STRING, "
    "person_description STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)


def customer_versions(src: Sources) -> DataFrame:
    """The customer dimension's row for every version of the customer's person, with the
    version's start in ``valid_from``.

    A person's versions are the current row and the archived rows older than it.
    """
    current = src["person"].select(F.col("BusinessEntityID").alias("c_id"), F.col("ModifiedDate").alias("c_date"))
    older = src["person_archive"].join(
        current, (F.col("BusinessEntityID") == F.col("c_id")) & (F.col("ModifiedDate") < F.col("c_date")), "left_semi"
    )
    versions = src["person"].select(older.columns).unionByName(older).withColumnRenamed("ModifiedDate", "valid_from")
    return star.customer_rows(src, star.person_names(versions, "valid_from"), ["valid_from"])


def _periods(versions: DataFrame) -> DataFrame:
    """Joins successive versions of equal names to one row and closes all but the last.

    Of versions that begin at the same time the one of latest ``version`` counts.  Where
    ``whole`` is true, a customer's first version holds from the beginning.
    """
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("version"))
    rows = versions.withColumn("next", F.lead("valid_from").over(by_time))
    rows = rows.where(F.col("next").isNull() | F.col("valid_from").isNull() | (F.col("next") > F.col("valid_from"))).drop("next")
    first = F.row_number().over(by_time) == 1
    rows = rows.withColumns({"first": first, "changed": first | ~_names().eqNullSafe(F.lag(_names()).over(by_time))}).where("changed")
    rows = rows.withColumn("valid_from", F.when(~(F.col("first") & F.col("whole")), F.col("valid_from")))
    return rows.withColumn("valid_to", F.lead("valid_from").over(by_time)).drop("version", "whole", "first", "changed")


def _names() -> F.Column:
    return F.struct("person_id", "firstname", "middlename", "lastname", "person_description")


def merged_periods(history: DataFrame) -> DataFrame:
    """``history`` with adjoining rows of equal names joined to one."""
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    adjoins = F.coalesce(F.lag("valid_to").over(by_time) == F.col("valid_from"), F.lit(False)) & _names().eqNullSafe(F.lag(_names()).over(by_time))
    runs = history.withColumn("begins", (~adjoins).cast("int")).withColumn("run", F.sum("begins").over(by_time))
    same = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    ends = [F.when(~F.bool_or(F.col(c).isNull()), value(c)).alias(c) for c, value in (("valid_from", F.min), ("valid_to", F.max))]
    return runs.groupBy(*same, "run").agg(*ends).select(*history.columns)


def customer_history(src: Sources) -> DataFrame:
    """The whole history, as far as the sources' archive goes back."""
    return _periods(customer_versions(src).withColumns({"version": F.col("valid_from"), "whole": F.lit(True)}))


def updated_history(history: DataFrame, src: Sources, now: dt.datetime | None = None) -> DataFrame:
    """``history`` with the changes that came after each customer's current row.

    Closed rows stay as they are, current rows get at most a ``valid_to``, and without
    changes nothing differs.  The archive need only reach back to the last update.  Special
    cases: a customer that moves to another person changes names when its own row was
    modified; a name that only arrives after its customer replaces the nameless row; and
    ``now`` (default: the current time) closes the names of customers and persons that are
    gone from the sources.
    """
    now = F.lit(now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    accounts = src["sales_customer"].select(F.col("CustomerID").alias("k_id"), F.coalesce("PersonID", F.lit(0)).alias("k_person"), F.col("ModifiedDate").alias("k_moved"))
    current = history.where(F.col("valid_to").isNull()).join(accounts, F.col("customer_id") == F.col("k_id"), "left")
    gone = F.col("k_id").isNull()
    named = ~F.col("person_description").startswith(" - ")
    moved = F.when(named & (F.col("k_person") != F.col("person_id")), F.greatest("k_moved", "valid_from")).alias("k_moved")
    known = current.where(~gone).select("k_id", named.alias("k_named"), F.col("valid_from").alias("k_from"), moved)

    # Versions count from the current row's start on; one that began before holds from there.
    lost = F.col("k_named") & F.col("person_description").startswith(" - ")
    since = F.coalesce("k_moved", F.when(lost, F.greatest(now, "k_from")), "k_from")
    later = customer_versions(src).join(known, F.col("customer_id") == F.col("k_id"), "left")
    later = later.withColumns({"version": F.col("valid_from"), "whole": since.isNull(), "valid_from": F.greatest("valid_from", since)})
    stored = current.where(~gone & named).withColumns({"version": F.lit(None).cast("timestamp_ntz"), "whole": F.lit(False)})
    columns = [*history.drop("valid_to").columns, "version", "whole"]
    return (
        history.where(F.col("valid_to").isNotNull())
        .unionByName(current.where(gone).withColumn("valid_to", now).select(history.columns))
        .unionByName(_periods(stored.select(columns).unionByName(later.select(columns))))
    )


def fact_with_names_at_sale(src: Sources) -> DataFrame:
    """The sales fact with ``customer_name``: the full name that was valid on the order
    date, so that old reports stay reproducible after a name has changed.

    Names are attached to the order headers.  Orders without a date or a known customer
    have no name.
    """
    names = customer_history(src).select(F.col("customer_id").alias("n_id"), F.col("full_name").alias("customer_name"), "valid_from", "valid_to")

    def named(headers: DataFrame) -> DataFrame:
        return left_period_lookup(headers, names, "h_customer", "n_id", "h_date", "valid_from", "valid_to").drop("n_id", "valid_from", "valid_to")

    return star.fact_with_order_columns(src, named, ["customer_name"])


def refresh_customer_history(spark: SparkSession, src: Sources, table: str) -> None:
    """Bring the stored history up to date; the first run, on a missing table, fills it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({HISTORY_DDL}) USING parquet")
    src = without_erased(spark, src, table.rpartition(".")[0] or spark.catalog.currentDatabase())
    replace_contents(spark, table, updated_history(spark.table(table), src))
