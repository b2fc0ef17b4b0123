"""Writes into existing warehouse tables.

The target's definition is never changed: rows are cast to the target's column
types and inserted by column name, or the target is pointed at files that already hold
its complete new contents.  A job that fails, at any moment, leaves the
target's rows as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _checked_cast(c: str, target_type) -> F.Column:
    """Cast to the target type; a non-NULL value that does not convert fails the job
    (whatever the session's ANSI setting) instead of turning into NULL."""
    casted = F.col(f"`{c}`").try_cast(target_type)
    return F.when(
        F.col(f"`{c}`").isNotNull() & casted.isNull(),
        F.raise_error(F.concat(F.lit(f"value of column {c} does not convert to {target_type.simpleString()}: "), F.col(f"`{c}`").cast("string"))),
    ).otherwise(casted)


def conform_to_table(df: DataFrame, table_schema) -> DataFrame:
    """``df`` with the target's columns in the target's order and types.

    Columns match by name, case-insensitively; target columns missing from ``df``
    become NULL; a ``df`` column the target lacks is an error.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_names = {f.name.lower() for f in table_schema.fields}
    extra = [c for c in df.columns if c.lower() not in target_names]
    if extra:
        raise ValueError(f"columns {extra} do not exist in the target table")
    cols = []
    for f in table_schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(_checked_cast(src, f.dataType).alias(f.name))
    return df.select(*cols)


def append_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to the existing ``table`` matching columns by name.

    Unlisted target columns get NULL and duplicates are kept.  The append is one
    distributed write committed as a whole: when any value fails to convert, the
    job fails and nothing is appended.
    """
    spark = df.sparkSession
    conform_to_table(df, spark.table(table).schema).write.insertInto(table, overwrite=False)


# ------------------------------------------------------------------- replacing contents
#
# New contents become a table of their own, a version, in the database beside the
# warehouse's (``<database>_versions``).  Publishing points the warehouse table at the
# version's files: one change in the catalog, and no file is copied.


def _split(spark: SparkSession, table: str) -> tuple[str, str]:
    """The names of a table's database and of the table in it."""
    *database, name = table.split(".")
    return (database[-1] if database else spark.catalog.currentDatabase()), name.lower()


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _versions_of(spark: SparkSession, database: str) -> str:
    """The database for versions, created when it is missing."""
    name = f"{database}_versions"
    if not spark.catalog.databaseExists(name):
        home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{home}_versions'")
    return name


def find_versions(spark: SparkSession, database: str, part: str) -> list[str]:
    """The versions whose names hold ``part``."""
    home = _versions_of(spark, database)
    return sorted(f"{home}.{r.tableName}" for r in spark.sql(f"SHOW TABLES IN {home} LIKE '*{part}*'").collect())


def stage_contents(spark: SparkSession, table: str, df: DataFrame, run: str = "", partition_by: Sequence[str] = ()) -> str:
    """Write ``df``, in the form of ``table``'s columns, as a new version and return its
    name, which holds ``run``.  Columns of ``partition_by`` may be additional."""
    database, name = _split(spark, table)
    version = f"{_versions_of(spark, database)}.{name}__{run}_{uuid.uuid4().hex[:12]}"
    rows = conform_to_table(df.drop(*partition_by), spark.table(table).schema) if not partition_by else df
    rows.write.format("parquet").partitionBy(*partition_by).saveAsTable(version)
    return version


def is_published(spark: SparkSession, version: str) -> bool:
    return not spark.sql(f"SHOW TBLPROPERTIES {version}").where("key = 'published'").isEmpty()


def publish(spark: SparkSession, table: str, version: str, partition: str = "") -> None:
    """Make the contents of ``version``, or of one partition of it, those of ``table``.

    The version that the table had before stays, for running readers and for going back,
    until ``remove_old_versions`` is called.
    """
    database, name = _split(spark, table)
    if not spark.catalog.tableExists(version):
        raise RuntimeError(f"{version} is gone: its old versions were removed while {table} was being loaded")
    before, home = _location(spark, table), _versions_of(spark, database)
    if not before.startswith(spark.catalog.getDatabase(home).locationUri):
        # The table's first files were no version: make them one, so that they can be removed.
        spark.sql(f"CREATE TABLE IF NOT EXISTS {home}.{name}__first LIKE {table} USING parquet LOCATION '{before}'")
    folder = _location(spark, version) + (f"/{partition}" if partition else "")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ('published' = 'true')")
    spark.catalog.refreshTable(table)


def replace_contents(spark: SparkSession, table: str, df: DataFrame) -> str:
    """Replace ``table``'s rows by ``df``, which may read the table itself.  Returns the
    name of the new version."""
    version = stage_contents(spark, table, df)
    publish(spark, table, version)
    return version


def remove_old_versions(spark: SparkSession, *tables: str) -> None:
    """Drop the versions of ``tables`` that no table of their database reads, with their
    files.  A load of these tables that is under way fails when it wants to publish."""
    for table in tables:
        database, name = _split(spark, table)
        live = [_location(spark, f"{database}.{t.name}") for t in spark.catalog.listTables(database) if t.tableType != "TEMPORARY"]
        for version in find_versions(spark, database, f"{name}__"):
            if not version.split(".")[1].startswith(f"{name}__") or any(f"{x}/".startswith(f"{_location(spark, version)}/") for x in live):
                continue
            if version.endswith("__first"):  # its files are not the catalog's to drop
                spark.createDataFrame([], spark.table(version).schema).write.insertInto(version, overwrite=True)
            spark.sql(f"DROP TABLE {version}")


def truncate_tables(spark: SparkSession, tables: Iterable[str]) -> None:
    """Empty each table, keeping its schema."""
    for t in tables:
        spark.sql(f"TRUNCATE TABLE {t}")


def run_sql_script(spark: SparkSession, script: str) -> None:
    """Run a stored multi-statement script in order and return nothing.

    Statements are split by Spark's own SQL parser (a script compound
    ``BEGIN ... END``); the first failing statement raises and later ones do not run.
    Statements already run are not undone.
    """
    body = script.strip().rstrip(";").strip()
    if not body.upper().startswith("BEGIN"):
        body = f"BEGIN\n{body};\nEND"
    spark.sql(body)
