"""Mixing document sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of about equally many words.  Slot i draws its source by the
i-th point of the golden-ratio sequence, looked up in the sources' cumulative targets;
these points are spread so evenly that every stretch of the mix holds the sources in
nearly their right proportions.  A source too small for a slot of its own gets one at the
end.  A source's documents are shuffled, laid end to end up to its target, and cut into as
many blocks of equal length as it has slots; its r-th slot takes its r-th block.  A source
that must give more than it has starts over.

Everything is a join, a sort or a sum over narrow rows; texts are read once, to count
their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import ID_KEY, TEXT_KEY, join_rows, running_totals, with_row_key
from lodestar.operators.joins import fits_broadcast

GOLDEN = 0.6180339887498949
CELLS = 4096
CHUNK_BITS = 16
SOURCE, SIZE = "__source", "__size"


def source_targets(sizes: DataFrame, weights: DataFrame, amount: float, most: float) -> DataFrame:
    """Per source (``source``, ``source_size``) its ``target``.

    The targets share ``amount`` times all sizes by ``weight``, but none exceeds ``most``
    times its source's size; what is cut off is shared again among the others.  Equal
    shares for each unit of weight rise to one level, at which the sources of the
    smallest size for their weight are full.  Windows see one row per source.
    """
    rows = join_rows(sizes, weights, "inner", ("source",)).withColumn("full", F.col("source_size") * most)
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * min(amount, most)
    rows = rows.withColumn("level", (wanted - full_before) / weight_left)
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least("full", F.col("weight") * level)).select("source", "source_size", "target")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mix: ``slot``, the number ``source_no`` of the source that it draws, and
    ``block``, how many earlier slots drew the same source.

    ``targets`` has ``source_no`` and the cumulative targets ``low`` and ``high``.
    """
    total = targets.agg(F.max("high")).first()[0] or 0.0
    slots = targets.sparkSession.range(round(total / block_words)).withColumnRenamed("id", "slot")
    # Two steps keep the fraction exact for slot numbers up to 2**40.
    high, low = F.shiftright("slot", 20), F.col("slot").bitwiseAND(F.lit((1 << 20) - 1))
    point = (high * ((1 << 20) * GOLDEN % 1) % 1 + low * GOLDEN) % 1
    slots = slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
    share = targets.where("high > low").select("source_no", (F.col("low") / total).alias("low"), (F.col("high") / total).alias("high"))
    last_cell = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = share.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last_cell)))
    drawn = slots.join(cells, "cell").where("point >= low and point < high").select("slot", "source_no").checkpoint()
    left_out = share.join(drawn.select("source_no").distinct(), "source_no", "left_anti")
    last = F.row_number().over(Window.orderBy("source_no")) + F.lit(round(total / block_words) - 1)  # one row per source
    drawn = drawn.unionByName(left_out.select(last.cast("long").alias("slot"), "source_no"))
    # Slots are ranked within chunks, so that a source with most of them is no single group.
    drawn = drawn.withColumn("chunk", F.shiftright("slot", CHUNK_BITS))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot"))
    return drawn.join(chunks, ["source_no", "chunk"]).select("slot", "source_no", (F.col("before") + rank - 1).alias("block"))


def _shares(
    docs: DataFrame, weights: DataFrame, amount: float, most: int, block_words: int, seed: int, id_col: str, text_col: str, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """Keyed rows, and what the mix takes of each distinct one."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = with_row_key(docs, id_col, text_col).select(ID_KEY, TEXT_KEY, F.col(source_col).alias("source"), words.alias("size"))
    rows = rows.checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, amount, most)
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    upto = by_source.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    targets = targets.withColumns(
        {
            "source_no": F.row_number().over(by_source),
            "high": F.sum("target").over(upto),
            "source_start": F.sum("source_size").over(upto) - F.col("source_size"),
        }
    ).withColumn("low", F.coalesce(F.lag("high").over(by_source), F.lit(0.0)))
    targets = targets.checkpoint()

    units = rows.groupBy(ID_KEY, TEXT_KEY, "source", "size").agg(F.count("*").alias("copies"))
    units = join_rows(units, targets.drop("low", "high"), "inner", ("source",))
    order = [F.col("source_no"), F.xxhash64(F.lit(seed), ID_KEY, TEXT_KEY), F.col(ID_KEY), F.col(TEXT_KEY)]
    units = running_totals(units, order, {"at": F.col("size") * F.col("copies")}).withColumn("at", F.col("at") - F.col("source_start"))
    units = units.checkpoint()

    slots = schedule(targets, block_words).checkpoint()
    # The first ``longer`` blocks of a source have ``length`` + 1 words, the others ``length``.
    blocks = targets.join(slots.groupBy("source_no").agg(F.count("*").alias("n")), "source_no")
    blocks = blocks.withColumn("upto", F.greatest(F.round("target").cast("long"), F.lit(1)))
    blocks = blocks.select("source_no", "upto", F.expr("upto div n").alias("length"), F.expr("upto % n").alias("longer")).checkpoint()
    if fits_broadcast(blocks):  # one row per source: else a source with most documents would gather in one task
        blocks = F.broadcast(blocks)

    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    laid = units.where("size > 0").select("source_no", "at", (F.col("size") * F.col("copies")).alias("words"), "source_size", rounds.alias("round"))
    laid = laid.withColumn("first", F.col("at") + F.col("round") * F.col("source_size")).join(blocks, "source_no").where("first < upto")
    laid = laid.withColumn("end", F.least(F.col("first") + F.col("words"), "upto"))

    def block_of(word: str) -> str:
        return f"if({word} < longer * (length + 1), {word} div (length + 1), longer + ({word} - longer * (length + 1)) div greatest(length, 1))"

    def start_of(block: str) -> Column:
        return F.expr(f"({block}) * length + least({block}, longer)")

    block = F.explode(F.sequence(F.expr(block_of("first")), F.expr(block_of("(end - 1)"))))
    laid = laid.select("source_no", "at", "first", "end", "length", "longer", block.alias("block"))
    part = F.least("end", start_of("block + 1")) - F.greatest("first", start_of("block"))
    taken = (
        laid.join(slots, ["source_no", "block"])
        .groupBy("source_no", "at")
        .agg(F.sum(part).alias("taken"), F.min("slot").alias("first_slot"))
        .withColumn("some", F.lit(True))
    )
    # Units without words stand at the same place as the next one, and take nothing.
    units = units.withColumn("some", F.col("size") > 0).join(taken, ["source_no", "at", "some"], "left")
    each = F.floor(F.coalesce("taken", F.lit(0)) / F.col("copies"))
    return rows, units.select(ID_KEY, TEXT_KEY, "source", "source_size", "target", each.alias("taken"), "first_slot")


def mix_shares(
    docs: DataFrame, weights: DataFrame, *, amount: float = 1.0, most: int = 2, block_words: int = 128, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What a mix takes of each document, in words.

    ``weights`` has a ``source`` (NULL included) and its ``weight``; documents of other
    sources are left out.  The mix has ``amount`` times all words of ``docs``, and takes
    no document more than ``most`` times.  Returns per row its id, ``size`` (words apart
    by ASCII white space; 0 for NULL), ``source_size``, ``target``, ``taken`` and
    ``first_slot``, where in the mix the document first appears (NULL if nowhere).  However
    small a source is, the mix takes its target, rounded to words and at least one.  Rows
    alike in id, text and source share alike.  The same input gives the same mix.
    """
    rows, units = _shares(docs, weights, amount, most, block_words, seed, id_col, text_col, source_col)
    found = join_rows(rows, units, "inner", (ID_KEY, TEXT_KEY, "source"))
    return found.select(F.col(ID_KEY).alias(id_col), "size", "source_size", "target", "taken", "first_slot")


def mixed_documents(
    docs: DataFrame, weights: DataFrame, *, amount: float = 1.0, most: int = 2, block_words: int = 128, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; documents of which it takes
    less than half, and those without words, are left out.  A source whose documents would
    all be left out keeps the one that comes first in the mix."""
    rows, units = _shares(docs, weights, amount, most, block_words, seed, id_col, text_col, source_col)
    sizes = rows.select(ID_KEY, TEXT_KEY, "source", "size").distinct()
    times = join_rows(units, sizes, "inner", (ID_KEY, TEXT_KEY, "source")).where("size > 0")
    key = (ID_KEY, TEXT_KEY, F.col("source").alias(SOURCE))
    times = times.select(*key, F.round(F.col("taken") / F.col("size")).cast("int").alias(SIZE), "first_slot").checkpoint()
    first = F.min(F.when(F.col("first_slot").isNotNull(), F.struct("first_slot", ID_KEY, TEXT_KEY)))
    lost = times.groupBy(SOURCE).agg(F.max(SIZE).alias(SIZE), first.alias("first")).where(f"{SIZE} = 0 and first is not null")
    times = times.drop("first_slot").unionByName(lost.select("first.*", SOURCE, F.lit(1).alias(SIZE)).drop("first_slot"))
    keyed = with_row_key(docs, id_col, text_col).withColumn(SOURCE, F.col(source_col))
    found = join_rows(keyed, times.where(f"{SIZE} > 0"), "inner", (ID_KEY, TEXT_KEY, SOURCE))
    return found.withColumn(SIZE, F.explode(F.sequence(F.lit(1), SIZE))).select(*docs.columns)
