"""How the text operators name rows, number them and read texts.

Tables of documents are large and their ids need not be unique, so decisions are
worked out on narrow tables and joined back by ``row_key``: the id and a hash of the
text.  Rows that agree in both are copies of one row and always share a decision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_KEY, TEXT_KEY = "__row_id", "__row_text"


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the two key columns that ``join_rows`` compares.  A NULL text
    counts as empty."""
    return docs.withColumns({ID_KEY: F.col(id_col), TEXT_KEY: F.xxhash64(F.coalesce(text_col, F.lit("")))})


def join_rows(left: DataFrame, right: DataFrame, how: str, on: tuple[str, ...] = (ID_KEY, TEXT_KEY)) -> DataFrame:
    """Joins two tables by columns in which NULL equals NULL, and keeps those of ``left``.

    A key of ``left`` may be very frequent: adaptive execution splits its partition.
    """
    other = right.withColumnsRenamed({c: f"{c}__other" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"{c}__other")) for c in on]
    return left.join(other, same, how).drop(*(f"{c}__other" for c in on))


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds to each row, per entry of ``totals``, the sum over all rows before it.

    The rows are range-partitioned by ``order``, so no key, however frequent, gathers
    in one task; only one row per partition meets in one place.  ``order`` should tell
    all rows apart, or rows that tie may swap their totals.  The sorted rows are
    checkpointed, so a recomputed task can't number them anew.
    """
    ordered = (
        rows.withColumns({f"__v_{name}": value for name, value in totals.items()})
        .orderBy(*order)
        .withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
        .checkpoint()
    )
    parts = ordered.groupBy("__part").agg(*[F.sum(f"__v_{name}").alias(f"__s_{name}") for name in totals])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__part", *[F.sum(f"__s_{name}").over(before).alias(f"__s_{name}") for name in totals])
    inside = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    nil = F.lit(0).cast("long")
    return (
        ordered.join(F.broadcast(starts), "__part")  # one row per partition
        .withColumns(
            {name: F.coalesce(f"__s_{name}", nil) + F.coalesce(F.sum(f"__v_{name}").over(inside), nil) for name in totals}
        )
        .select(*rows.columns, *totals)
    )


# --- texts as bytes, inside Arrow functions ---

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins (and the last ends).
    NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, most: int = 1 << 21) -> list[tuple[int, int]]:
    """Runs of texts (first, end) of about ``most`` bytes; a longer text has its own."""
    runs, first = [], 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        runs.append((first, end := max(end, first + 1)))
        first = end
    return runs


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and per text the number of runs
    before it (and at last of all).  ``is_word`` has a boolean for each byte value."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts[bounds] = inside[1:-1][bounds]
    ends[bounds - 1] = inside[1:-1][bounds - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


MIX = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run, eight bytes a step."""
    import xxhash

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64) * MIX
    todo = np.flatnonzero((left > 0) & (left <= LONG_WORD))
    at = starts[todo]
    while len(todo):
        n = left[todo]
        lane = lanes[at]
        short = n < 8
        lane[short] &= (np.uint64(1) << (n[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        h[todo] = mix(h[todo] ^ lane)
        left[todo] -= 8
        keep = n > 8
        todo, at = todo[keep], at[keep] + 8
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return h
