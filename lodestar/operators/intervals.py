"""Looking up the row that was in force at a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import epoch_micros

DAY = 24 * 3600 * 1_000_000


def left_period_lookup(
    left: DataFrame, periods: DataFrame, left_key: str, right_key: str, at: str, begin: str, end: str, *, slot_days: int = 366
) -> DataFrame:
    """``left`` with the row of ``periods`` that has its key and was in force at its time:
    ``begin`` <= ``at`` < ``end``, a NULL bound being open.

    Time is cut into slots, and a period gets a row for each slot that it touches between
    the first and the last time asked for.  Rows then meet by key and slot, so those of a
    very frequent key are spread over its slots.  All columns of both sides are kept and
    must have different names; rows without a key, time or match get NULLs.
    """
    first, last = left.agg(F.min(at), F.max(at)).first()

    def slot(time: Column) -> Column:
        return F.floor(epoch_micros(time) / (slot_days * DAY))

    asked = [slot(F.lit(t).cast("timestamp_ntz")) for t in (first, last)]
    touched = F.sequence(F.greatest(slot(F.col(begin)), asked[0]), F.least(slot(F.col(end)), asked[1]))
    some = (slot(F.col(begin)) <= asked[1]) | F.col(begin).isNull()
    some = some & ((slot(F.col(end)) >= asked[0]) | F.col(end).isNull())
    spread = periods.where(some).withColumn("_slot_r", F.explode(touched))
    in_force = (F.col(begin).isNull() | (F.col(begin) <= F.col(at))) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_slot") == F.col("_slot_r"))
    return left.withColumn("_slot", slot(F.col(at))).join(spread, same & in_force, "left").drop("_slot", "_slot_r")
