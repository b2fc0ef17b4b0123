"""Shards along a Hilbert curve, so that readers can skip files by several columns.

Each metadata column is cut into ranges of about equally many texts.  The ranges are a
document's coordinates, and its place on the Hilbert curve through them its sort key:
neighbours on the curve are near in every column.  The sorted documents are cut into
runs of about equal bytes, so each shard covers a small box of the metadata.  Equal
texts have one place and stay in one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import ID_KEY, TEXT_KEY, join_rows, running_totals, with_row_key

BITS = 8


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """The place of a point on the Hilbert curve that fills a cube of ``2**bits`` cells a
    side, by Skilling's transposition: undo the curve's turns bit by bit, Gray-decode,
    and interleave the bits."""
    n = len(coordinates)
    turns = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        low, own = q - 1, F.get(x, i)
        hit = own.bitwiseAND(q) != 0
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, k: F.when(k == 0, v.bitwiseXOR(F.when(hit, low).otherwise(swap)))
            .when((k == i) & ~hit, v.bitwiseXOR(swap))
            .otherwise(v),
        )

    turned = F.aggregate(F.array(*[c.cast("long") for c in coordinates]), F.array().cast("array<long>"), lambda a, v: F.array_append(a, v))
    turned = F.aggregate(turns, turned, turn)
    # Gray code: each value is XORed with all before it.
    grey = F.aggregate(
        turned,
        F.array().cast("array<long>"),
        lambda a, v: F.array_append(a, v.bitwiseXOR(F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0).cast("long")))),
    )

    def interleave(x: Column) -> Column:
        last = F.element_at(x, -1)
        flip = F.lit(0).cast("long")
        for b in range(1, bits):
            flip = flip.bitwiseXOR(F.when(F.getbit(last, F.lit(b)) == 1, (1 << b) - 1).otherwise(0))
        places = [(i, b) for b in range(bits) for i in range(n)]
        bit = [F.getbit(F.get(x, F.lit(i)).bitwiseXOR(flip), F.lit(b)).cast("long") * (1 << (b * n + n - 1 - i)) for i, b in places]
        return sum(bit[1:], bit[0])

    return F.element_at(F.transform(F.array(grey), interleave), 1)


def _coordinates(groups: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """Replaces each column by the number of its range (NULL sorts first)."""
    n = groups.count()
    for c in columns:
        values = running_totals(groups.groupBy(c).agg(F.count("*").alias("__n")), [F.col(c)], {"__before": F.col("__n")})
        at = F.floor((F.col("__before") + F.col("__n") / 2) * (1 << bits) / n)
        groups = join_rows(groups, values.select(c, at.alias(f"{c}_range")), "inner", (c,)).drop(c)
    return groups


def hilbert_shards(
    docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang"), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text, and one for the row), ``shard``
    (from 0) and ``slot`` (the row's place in its shard, from 0 without gaps).

    The curve runs through ``dimensions`` and the size.  Shards differ in bytes by no
    more than their largest group of equal texts: groups stay whole, even one larger than a
    shard, which then makes the shards uneven.  A group takes its smallest metadata.  NULL texts count as empty, and NULLs in any column sort first.  Existing
    columns named like the new ones are replaced.
    """
    size = F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long") + 1
    names = {c: f"__d{i}" for i, c in enumerate(dimensions)}
    keyed = with_row_key(docs, id_col, text_col)
    rows = keyed.select(ID_KEY, TEXT_KEY, size.alias("size"), *[F.col(c).alias(d) for c, d in names.items()])
    units = rows.groupBy(ID_KEY, TEXT_KEY).agg(
        F.count("*").alias("copies"), F.min("size").alias("size"), *[F.min(d).alias(d) for d in names.values()]
    )
    units = units.checkpoint()
    groups = units.groupBy(TEXT_KEY).agg(
        F.sum(F.col("size") * F.col("copies")).alias("bytes"), F.min("size").alias("__size"), *[F.min(d).alias(d) for d in names.values()]
    )
    axes = [*names.values(), "__size"]
    groups = _coordinates(groups.checkpoint(), axes, BITS)
    groups = groups.select(TEXT_KEY, "bytes", hilbert_index([F.col(f"{a}_range") for a in axes]).alias("curve"))
    groups = groups.checkpoint()  # sorting reads its rows twice
    groups = running_totals(groups, [F.col("curve"), F.col(TEXT_KEY)], {"before": F.col("bytes")})
    total = units.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 1
    shard = F.floor((F.col("before") + F.col("bytes") / 2) * shards / total).cast("int")
    placed = units.join(groups.select(TEXT_KEY, "curve", shard.alias("shard")), TEXT_KEY)
    order = [F.col("shard"), F.col("curve"), F.col(TEXT_KEY), F.col(ID_KEY)]
    placed = running_totals(placed, order, {"rows_before": F.col("copies")})
    starts = placed.groupBy("shard").agg(F.min("rows_before").alias("shard_start"))
    slots = placed.join(F.broadcast(starts), "shard").select(  # one row per shard
        ID_KEY, TEXT_KEY, F.col("size").alias("__size"), F.col("shard").alias("__shard"), (F.col("rows_before") - F.col("shard_start")).alias("__slot")
    )
    copy = F.row_number().over(Window.partitionBy(ID_KEY, TEXT_KEY).orderBy(ID_KEY)) - 1
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return join_rows(keyed, slots, "inner").withColumn("__slot", F.col("__slot") + copy).select(
        *kept, F.col("__size").alias("size"), F.col("__shard").alias("shard"), F.col("__slot").alias("slot")
    )
