"""Selecting and renaming columns by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the source columns named by ``mapping``'s keys, renamed to its values,
    in the mapping's order.

    Source names resolve case-insensitively and may be reserved words (``Group``); a
    name that matches no column, or matches several, is an error.
    """
    by_lower: dict[str, list[str]] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    cols = []
    for source, target in mapping.items():
        found = by_lower.get(source.lower(), [])
        if len(found) != 1:
            raise ValueError(f"column {source!r} matches {found or 'no column'} in {df.columns}")
        cols.append(F.col(f"`{found[0]}`").alias(target))
    return df.select(*cols)
