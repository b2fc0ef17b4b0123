"""A Merkle manifest: one digest stands for a whole dataset, and any row can be proved part of it.

Each row is a leaf.  The leaves of a group (a source, say) stand in order; every run of
three nodes gets one parent, the digest of theirs, until one is left.  The groups' last
nodes are joined in the same way to the root.  The manifest stores what each digest's
children are, so a proof needs no positions of nodes: a request for a leaf starts at the
root, follows the digits of the leaf's rank down the stored children, and collects the
ones that it passes by.  Read upwards, they are what turns the leaf into the root.

Six levels are stored together, as one row for the node at their top.  So a tree of a
billion leaves has four layers of such rows, and requests that share a node's row
descend through it together.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import join_rows, running_totals

RUN = 3
LEVELS = 6
SPAN = RUN**LEVELS

PATH = "array<struct<left:string,right:string>>"
GROWN = "struct<digest:string,records:array<struct<digest:string,children:array<string>>>>"
BELOW = f"array<struct<digest:string,path:{PATH}>>"


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values as lowercase hex: each as its text with its length in
    UTF-8 bytes before it, so that no two rows look alike, and NULL as '-'."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(n: int) -> int:
    """How many levels a row stores above ``n`` nodes of a tree."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // RUN), levels + 1
    return levels


def _grow(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
    """The node above all of ``nodes``, and the children of every node on the way."""
    out = []
    for level, n in zip(nodes.to_pylist(), sizes.to_pylist()):
        records = []
        for _ in range(_levels(n)):
            runs = [level[i : i + RUN] for i in range(0, len(level), RUN)]
            level = [sha256("".join(run).encode()).hexdigest() for run in runs]
            records += [{"digest": d, "children": run} for d, run in zip(level, runs)]
        out.append({"digest": level[0], "records": records})
    record = pa.struct({"digest": pa.string(), "children": pa.list_(pa.string())})
    return pa.array(out, pa.struct({"digest": pa.string(), "records": pa.list_(record)}))


def _descend(tops: pa.Array, records: pa.Array, places: pa.Array, sizes: pa.Array) -> pa.Array:
    """Per place the node found there, and the children passed by on the way down."""
    out = []
    for top, known, asked, n in zip(tops.to_pylist(), records.to_pylist(), places.to_pylist(), sizes.to_pylist()):
        children, found = {r["digest"]: r["children"] for r in known}, []
        for place in asked:
            at, path = top, []
            for level in reversed(range(_levels(n))):
                run, digit = children[at], place // RUN**level % RUN
                path.append({"left": "".join(run[:digit]), "right": "".join(run[digit + 1 :])})
                at = run[digit]
            found.append({"digest": at, "path": path})
        out.append(found)
    step = pa.struct({"left": pa.string(), "right": pa.string()})
    return pa.array(out, pa.list_(pa.struct({"digest": pa.string(), "path": pa.list_(step)})))


@dataclass
class Manifest:
    """``root`` is NULL for a table without rows.  ``leaves`` has a row per row of the
    table: its ``leaf``, the number ``tree`` of its group, its ``place`` there, the
    group's ``size``, and the columns kept.  ``layers`` has the stored nodes from the
    leaves up, the first ``tree_layers`` of them below the groups' own roots."""

    root: str | None
    groups: int
    leaves: DataFrame
    layers: list[DataFrame]
    tree_layers: int


def build(docs: DataFrame, leaf: Column, folder: str, *keep: str | Column, group_col: str = "source", id_col: str = "doc_id") -> Manifest:
    """Writes the manifest of ``docs`` to ``folder``.

    ``leaf`` is a row's digest (``row_digest``).  Groups stand in the order of their names
    and rows in that of their ids, NULL first; rows that share an id stand in the order of
    their digests.  ``keep`` names further columns for ``leaves``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(group_col).alias("__group"), F.col(id_col).alias("__id"), leaf.alias("leaf"), *keep)
    order = [F.col("__group").asc_nulls_first(), F.col("__id").asc_nulls_first(), F.col("leaf")]
    rows = running_totals(rows, order, {"place": F.lit(1)})
    groups = rows.groupBy("__group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    number = F.row_number().over(Window.orderBy("first")) - 1  # one row per group
    rows = join_rows(rows, groups.withColumn("tree", number.cast("long")), "inner", ("__group",))
    rows.withColumn("place", F.col("place") - F.col("first")).drop("__group", "__id", "first").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    layers, tree_layers = [], 0
    trees, most = leaves.agg(F.count_if(F.col("place") == 0), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = leaves.select("tree", "place", F.col("size").alias("n"), F.col("leaf").alias("digest"))
    while not tree_layers or most > 1:
        grouped = nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("pack"), "n")
        packs = grouped.agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))  # SPAN at most
        packs = packs.withColumn("top", F.arrow_udf(_grow, GROWN)("nodes.digest", "n"))
        packs.select("tree", F.col("pack").alias("place"), F.ceil(F.col("n") / SPAN).alias("n"), "top.*").write.parquet(f"{folder}/nodes/{len(layers)}")
        layers.append(spark.read.parquet(f"{folder}/nodes/{len(layers)}"))
        nodes, most = layers[-1].drop("records"), -(-most // SPAN)
        if not tree_layers and most <= 1:
            # Each group has come down to one node: go on with these.
            nodes = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("n"), "digest")
            tree_layers, most = len(layers), trees
    top = nodes.first()
    return Manifest(top and top["digest"], trees, leaves, layers, tree_layers)


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """``leaves`` with the root of their group in ``subroot`` and the way up in ``path``:
    per level the digests to put to the ``left`` and to the ``right`` before hashing.

    ``leaves`` are rows of the manifest's own, each at most once, with any further columns.
    """
    position = ("tree", "place", "size")
    own = F.struct(*[c for c in leaves.columns if c not in position]).alias("own")
    asked = [leaves.select("tree", "place", F.col("size").alias("n"), own)]
    for layer in range(1, len(manifest.layers)):
        up = asked[-1].select("tree", F.expr(f"place div {SPAN}").alias("place"), F.ceil(F.col("n") / SPAN).alias("n")).distinct()
        if layer == manifest.tree_layers:
            up = up.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(manifest.groups).alias("n"))
        asked.append(up)

    found = leaves.sparkSession.createDataFrame(
        [(0, 0, manifest.root, [], manifest.root)], f"tree long, pack long, digest string, path {PATH}, subroot string"
    )
    for layer in reversed(range(len(manifest.layers))):
        if layer + 1 == manifest.tree_layers < len(manifest.layers):
            found = found.select(F.col("pack").alias("tree"), F.lit(0).cast("long").alias("pack"), "digest", "path", F.col("digest").alias("subroot"))
        asks = F.collect_list(F.struct("place", *(["own"] if layer == 0 else [])))
        packs = asked[layer].groupBy("tree", F.expr(f"place div {SPAN}").alias("pack"), "n").agg(asks.alias("asks"))
        known = manifest.layers[layer].select("digest", "records").dropDuplicates(["digest"])
        packs = packs.join(found, ["tree", "pack"]).join(known, "digest")
        packs = packs.withColumn("below", F.arrow_udf(_descend, BELOW)("digest", "records", "asks.place", "n"))
        one = packs.select("tree", "path", "subroot", F.explode(F.arrays_zip("asks", "below")).alias("one"))
        found = one.select(
            "tree", F.col("one.asks.place").alias("pack"), F.col("one.below.digest").alias("digest"),
            F.concat("path", "one.below.path").alias("path"), "subroot", *(["one.asks.own"] if layer == 0 else []),
        )
    return found.select("own.*", "subroot", F.reverse("path").alias("path"))


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))
