"""Left lookup joins that stay fast at scale.

Every join in the star load is a LEFT JOIN on one equality, so a NULL key never
matches.  Two things decide the plan:

* a lookup side of checked, bounded size is broadcast, so the large side is never
  shuffled for it;
* otherwise both sides shuffle on the key.  Left rows with a NULL key can never
  match, but they would all hash to one shuffle partition (most orders have no
  salesperson, for instance) and make it a straggler.  They are spread instead: the
  join also compares a second key that is 0 on the right side and on non-NULL left
  keys, and a deterministic hash of the row for NULL left keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.config import broadcast_byte_limit, broadcast_row_limit

# Number of distinct spread values given to NULL-key rows in a shuffle join; any
# value above the shuffle partition count spreads them over every partition.
NULL_SPREAD = 4096


# Estimated bytes per value, by type; text is assumed to average 32 bytes.
_WIDTHS = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "long": 8, "float": 4, "double": 8,
    "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 32, "binary": 32,
}


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough per-row size of ``df`` from its schema (decimals 16, other types 32)."""
    total = 16  # per-row overhead of a hashed broadcast relation
    for f in df.schema.fields:
        name = f.dataType.typeName()
        total += 16 if name.startswith("decimal") else _WIDTHS.get(name, 32)
    return total


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default: the session limit) and
    its estimated size (rows x ``estimated_row_bytes``) stays under the session's
    byte limit.

    Counting is one cheap job over the lookup side only (column-pruned, and answered
    from Parquet footers for plain scans); it is what proves the broadcast bound.
    """
    spark = df.sparkSession
    limit = broadcast_row_limit(spark) if max_rows is None else max_rows
    limit = min(limit, broadcast_byte_limit(spark) // estimated_row_bytes(df))
    return df.limit(limit + 1).count() <= limit


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    broadcast: bool | None = None,
    null_keys: bool = True,
) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key``.

    Column names of the two sides must be disjoint; every column of both is kept.
    ``broadcast`` forces the strategy; by default the right side is broadcast when
    ``fits_broadcast`` proves it small (rows and estimated bytes), and shuffled
    otherwise.  ``null_keys=False`` says that ``left_key`` is hardly ever NULL: such rows
    are then not spread, and a side that is already partitioned by its key stays as it is.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"left_lookup needs disjoint column names; both have {sorted(clash)}")
    small = fits_broadcast(right) if broadcast is None else broadcast
    cond = F.col(left_key) == F.col(right_key)
    if small:
        return left.join(F.broadcast(right), cond, "left")
    if not null_keys:
        return left.join(right, cond, "left")
    spread = F.when(
        F.col(left_key).isNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(NULL_SPREAD))
    ).otherwise(F.lit(0))
    salted = left.withColumn("_null_spread", spread)
    # Always 0, but computed from the key: a literal 0 would be folded away by the
    # optimizer and the spread value would stop being part of the shuffle key.
    target = right.withColumn("_null_spread_r", F.pmod(F.xxhash64(F.col(right_key)), F.lit(1)))
    joined = salted.join(target, cond & (F.col("_null_spread") == F.col("_null_spread_r")), "left")
    return joined.drop("_null_spread", "_null_spread_r")
