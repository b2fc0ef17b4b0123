"""How many tasks rows need, so that each gets a bounded share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets, about.  A row takes a few hundred bytes at most while it is
#: sorted, joined and counted.
ROWS_PER_TASK = 400_000


def shares(rows: DataFrame) -> int:
    """The number of partitions in which each holds about ``ROWS_PER_TASK`` rows or fewer, but no
    fewer than the session's: a join or count that follows then keeps them."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_TASK + 1)
