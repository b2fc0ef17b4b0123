"""Erasing people from the warehouse for good, while their customers' sales stay.

The ids of erased people stay in a list beside the tables, ``erased_people``.  Every load
of the warehouse leaves the persons on it out, so names don't come back with the next
refresh although the source still has them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans import star
from lodestar.sinks.tables import remove_old_versions, replace_contents

Sources = Mapping[str, DataFrame]

LIST = "erased_people"


class _Remaining(Mapping):
    """Source tables of which those with persons' names lack the ``erased`` ones."""

    def __init__(self, src: Sources, erased: DataFrame) -> None:
        self.src, self.erased = src, erased

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ("person", "person_archive"):
            return self.src[name]
        return self.src[name].join(self.erased, F.col("BusinessEntityID") == F.col("erased_id"), "left_anti")

    def __iter__(self):
        return iter(self.src)

    def __len__(self) -> int:
        return len(self.src)


def without_erased(spark: SparkSession, src: Sources, database: str) -> Sources:
    """``src`` without the persons, and their earlier versions, that were erased from
    ``database``.  Loads into other stores call this too, to pass no erased name on."""
    if not spark.catalog.tableExists(f"{database}.{LIST}"):
        return src
    return _Remaining(src, spark.table(f"{database}.{LIST}"))


def erase_people(
    spark: SparkSession,
    database: str,
    people: DataFrame,
    customers: str = "dim_customer",
    employees: str = "dim_employee",
    history: str = "customer_history",
) -> None:
    """Erase the persons whose ids are in the only column of ``people``.

    The three tables then hold what their models give for a person who doesn't exist;
    other rows, and the facts, stay as they are.  The ids are listed before any table
    changes, so an erasure that was stopped is finished by repeating it.  Earlier versions
    of the tables are removed with their files.  Unknown ids and repeated requests change
    nothing.
    """
    from lodestar.plans.history import merged_periods  # which reads the list of erased people itself

    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{LIST} (erased_id BIGINT) USING parquet")
    known = spark.table(f"{database}.{LIST}")
    asked = people.toDF("erased_id").where("erased_id IS NOT NULL").distinct()
    asked.join(known, "erased_id", "left_anti").checkpoint().write.insertInto(f"{database}.{LIST}")
    erased = spark.table(f"{database}.{LIST}")
    nobody = spark.createDataFrame([], "BusinessEntityID BIGINT, FirstName STRING, MiddleName STRING, LastName STRING")

    def parted(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows of erased people, and the others."""
        same = F.col(key) == F.col("erased_id")
        return table.join(erased, same, "left_semi"), table.join(erased, same, "left_anti")

    gone, stay = parted(spark.table(f"{database}.{customers}"), "person_id")
    replace_contents(spark, f"{database}.{customers}", stay.unionByName(star.without_names(gone)))

    gone, stay = parted(spark.table(f"{database}.{employees}"), "employee_id")
    nameless = star.dim_employee({"hr_employee": gone.select(F.col("employee_id").alias("BusinessEntityID")), "person": nobody})
    replace_contents(spark, f"{database}.{employees}", stay.unionByName(nameless))

    gone, stay = parted(spark.table(f"{database}.{history}"), "person_id")
    replace_contents(spark, f"{database}.{history}", stay.unionByName(merged_periods(star.without_names(gone))))
    remove_old_versions(spark, *(f"{database}.{t}" for t in (customers, employees, history)))
