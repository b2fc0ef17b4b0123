"""Order-line versions: exact copies removed, or only the latest version kept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lodestar.operators.versions import drop_exact_copies, latest_per_key

Sources = Mapping[str, DataFrame]


def dedupe_order_lines(src: Sources) -> DataFrame:
    """Order lines with exact re-delivered copies removed; corrected versions (which
    differ in ModifiedDate) are kept."""
    return drop_exact_copies(src["order_detail"])


def latest_lines(lines: DataFrame) -> DataFrame:
    """The current version of each order line: the row with the latest ModifiedDate
    per SalesOrderDetailID."""
    return latest_per_key(lines, ["SalesOrderDetailID"], "ModifiedDate")


def latest_order_lines(src: Sources) -> DataFrame:
    return latest_lines(src["order_detail"])
