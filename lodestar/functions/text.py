"""Scalar column expressions.  All but ``fold_name`` are built-in Spark expressions,
so they stay inside whole-stage code generation; ``fold_name`` needs Unicode
normalization, which Spark lacks, and runs as an Arrow-batched pandas UDF."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_default(c: ColumnLike, default) -> Column:
    """``c``, or ``default`` where ``c`` is NULL (0 for unknown keys, '' for unknown text)."""
    return F.coalesce(_col(c), F.lit(default))


def replace_text(c: ColumnLike, old: str, new: str) -> Column:
    """Replace every occurrence of the literal ``old`` by ``new``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def concat_text(*parts: ColumnLike) -> Column:
    """Concatenate, treating NULL parts as empty text and keeping every separator.

    ``concat`` would turn the whole result NULL and ``concat_ws(' ', ...)`` would drop
    separators next to a NULL; an empty separator with literal separators in
    ``parts`` keeps them all.  Non-text parts are converted to their text form.
    """
    return F.concat_ws("", *[_col(p).cast("string") for p in parts])


def id_label(id_col: ColumnLike, text: ColumnLike) -> Column:
    """``'<id> - <text>'``, with a NULL id or text counting as empty text."""
    return concat_text(id_col, F.lit(" - "), text)


def fold_name(c: ColumnLike) -> Column:
    """Fold a name for matching: Unicode canonical decomposition, combining marks
    removed, case folded, trimmed, and runs of white space collapsed to one space.

    Spark has no Unicode normalization function, so this one step runs as a
    vectorized pandas UDF (Arrow batches, not one Python call per row).
    """
    return _fold_names(_col(c))


@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    decomposed = names.str.normalize("NFD")
    # Combining marks (accents and the like) are the characters of Unicode category M.
    bare = decomposed.map(
        lambda s: s if s is None or s != s else "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    )
    return bare.str.casefold().str.strip().str.replace(r"\s+", " ", regex=True)


def year_month(ts: ColumnLike) -> Column:
    """The ``yyyy-MM`` text of a timestamp (NULL for NULL)."""
    return F.date_format(_col(ts), "yyyy-MM")


def epoch_micros(ts: ColumnLike) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value, independent of
    the session time zone (so differences never shift across daylight-saving changes)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
