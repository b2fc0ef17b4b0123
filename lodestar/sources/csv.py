"""Headerless CSV extracts read with a caller-given schema.

Text survives exactly: leading, trailing and doubled spaces are kept, an empty
quoted field is the empty string and ``\\N`` is NULL, quotes inside a quoted field
are doubled.  A field that does not parse as its column's type becomes NULL;
``read_csv_checked`` additionally reports such rows with their raw line and file.

A quoted field may hold line breaks, so a file is read by one task.  For large files
known to have none, ``line_breaks=False`` lets several tasks share a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def read_csv(spark: SparkSession, path: str, schema: str | StructType, line_breaks: bool = True) -> DataFrame:
    """Read headerless CSV files under ``path`` with ``schema``."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks).schema(_schema(spark, schema)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV that ``read_csv`` reads back unchanged."""
    opts = dict(CSV_OPTIONS, emptyValue='""')
    df.write.mode("overwrite").options(**opts).csv(path)


RAW_COLUMN = "_raw_line"


def read_csv_checked(
    spark: SparkSession, path: str, schema: str | StructType, staging_dir: str, line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected rows) of the CSV files under ``path``.

    A row is rejected when any field fails to parse as its type; the rejected
    frame holds ``raw_line`` and ``file_name``.  The files are parsed once and the
    parse (rows plus raw line of rejects) is staged to ``staging_dir``; both frames
    read that staged copy, so they are consistent and the text is not parsed twice.
    """
    base = _schema(spark, schema)
    with_raw = StructType(base.fields + [StructField(RAW_COLUMN, StringType())])
    parsed = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", line_breaks)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RAW_COLUMN)
        .schema(with_raw)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    parsed.write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    good = staged.where(F.col(RAW_COLUMN).isNull()).select(*[f.name for f in base.fields])
    bad = staged.where(F.col(RAW_COLUMN).isNotNull()).select(F.col(RAW_COLUMN).alias("raw_line"), "file_name")
    return good, bad
