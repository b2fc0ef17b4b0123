"""Near-duplicate documents by SimHash, found with ball hashing.

Each document gets a 64-bit fingerprint: the majority vote, bit by bit, of the hashes
of its word shingles.  Documents are near copies if their fingerprints differ in at
most ``max_bits`` bits.  Two such fingerprints always have a common value half-way:
one that differs from either in at most ``max_bits / 2`` bits.  So every distinct
fingerprint emits all values that near (65 for two bits), the values are shuffled, and
fingerprints that meet are compared and linked.  Copies of a document share one
fingerprint and are joined only at the end; a ball holds a bounded number of distinct
fingerprints, so no value gathers a large group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.rows import ID_KEY, TEXT_KEY, join_rows, with_row_key

SEED = 42


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Each
    shingle counts as often as it occurs; a text of fewer words is one shingle, and a
    text without words (or NULL) has fingerprint 0.  A bit is set if it is set in more
    than half of the shingles' XXH64 values.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_vote(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def _vote(text: str | None, shingle_words: int) -> int:
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 19):
        votes += np.unpackbits(hashes[i : i + (1 << 19)]).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(votes * 16 > len(hashes)).view(">i8")[0])  # 8 bytes a hash


def as_hex(value: str | Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct values of column ``fingerprint`` that connect all
    values within ``max_bits`` (an even number) of each other.

    Values that meet are linked to the smallest among them, not each to each: that
    connects the same values with far fewer pairs.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    flips = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    # Each value becomes many rows: spread the values over all tasks first.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = fingerprints.select("fingerprint").repartition(tasks, "fingerprint")
    ball = values.select("fingerprint", F.explode(F.lit(signed).cast("array<long>")).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")
    )
    met = ball.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("near")).alias("a"))
    pairs = met.where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _classes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Keyed rows with their fingerprint; per fingerprint its component."""
    rows = with_row_key(docs, id_col, text_col).select(ID_KEY, TEXT_KEY, fingerprint(text_col, shingle_words).alias("fingerprint"))
    rows = rows.checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min(F.struct(F.col(ID_KEY).isNull(), ID_KEY, TEXT_KEY)).alias("first"))
    found = connected_components(links(distinct, max_bits))
    placed = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    return rows, placed


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that chains of near copies reach, its own included.

    Empty and NULL texts share fingerprint 0.  Rows that repeat an id stay apart; NULL
    ids count as larger than any other, so a component of them alone has a NULL id.
    Other columns of ``docs`` are ignored, and an empty table gives an empty one.
    """
    rows, placed = _classes(docs, id_col, text_col, shingle_words, max_bits)
    smallest = placed.groupBy("component").agg(F.min("first").getField(ID_KEY).alias("component_id"))
    ids = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select(F.col(ID_KEY).alias(id_col), as_hex("fingerprint").alias("fingerprint"), "component_id")


def keep_one_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each component of near copies: the one of smallest id."""
    _, placed = _classes(docs, id_col, text_col, shingle_words, max_bits)
    first = placed.groupBy("component").agg(F.min("first").alias("first")).select(f"first.{ID_KEY}", f"first.{TEXT_KEY}")
    kept = join_rows(with_row_key(docs, id_col, text_col), first, "left_semi")
    return kept.dropDuplicates([ID_KEY, TEXT_KEY]).select(*docs.columns)
