"""Versioned rows: exact-copy removal and the latest version per key."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import fits_broadcast


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, NULL equal to NULL).

    Runs as a hash aggregate with a map-side partial step, so re-delivered copies
    are removed before the shuffle rather than after it.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each key.

    Rows tied on key and version are taken to be copies, so any one of them is kept.
    One shuffle on the key; ``row_number() == 1`` lets Spark apply a partial group
    limit on the map side before that shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def latest_in_place(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """``latest_per_key`` for rows of which few have several versions.

    The keys with several rows are looked up at once.  When they are few, only their rows
    are shuffled and compared, and all others stay where and in the order they are.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    repeated = repeated.checkpoint()
    if not fits_broadcast(repeated):
        return latest_per_key(df, keys, version)
    same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    several = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").union(latest_per_key(several, keys, version))
