"""Walks over a parent-pointer forest (for example employees and their managers).

Both operators use pointer jumping: every round, each node replaces its pointer by
its pointer's pointer, so a path of length d is covered in about log2(d) rounds of
DataFrame joins, whatever the depth.  Each round's state is checkpointed to the
shared checkpoint folder, so lineage stays short and lost executors recompute only
the last round.

Cycles are allowed in the input.  A walk that enters a cycle never reaches a root;
after enough rounds to cover any simple path, such nodes are reported as cyclic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _valid_parents(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(id, parent, dangling): parent kept only when it is itself a node."""
    ids = nodes.select(F.col(node).alias("_pid")).distinct()
    joined = nodes.select(F.col(node).alias("id"), F.col(parent).alias("raw")).join(
        ids, F.col("raw") == F.col("_pid"), "left"
    )
    return joined.select(
        "id",
        F.col("_pid").alias("parent"),
        (F.col("raw").isNotNull() & F.col("_pid").isNull()).alias("dangling"),
    )


def _with_tops(edges: DataFrame) -> DataFrame:
    """``edges`` with the parents that are tops themselves: ``t_id``, ``t_dangling``."""
    tops = edges.where("parent IS NULL").select(F.col("id").alias("t_id"), F.col("dangling").alias("t_dangling"))
    return edges.join(tops, F.col("parent") == F.col("t_id"), "left")


def _rounds_for(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2)))) + 1


def walk_to_root(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Per node: ``level`` (links followed to the top), ``top_id`` (the node reached)
    and ``broken`` (the walk stopped at a parent id that is not a node).

    Nodes whose walk enters a cycle get level NULL, top_id NULL and broken true.
    """
    edges = _valid_parents(nodes, node, parent).checkpoint()
    n = edges.count()
    # State: jump = the ancestor 2^k links up, or the top if closer.  A node is done once
    # its jump is a top.  Only others are joined, so that the many nodes below one top
    # never meet at its id.
    state = _with_tops(edges).select(
        "id",
        F.coalesce("parent", "id").alias("jump"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        (F.col("parent").isNull() | F.col("t_id").isNotNull()).alias("done"),
        F.coalesce("t_dangling", "dangling").alias("broken"),
    ).checkpoint()
    for _ in range(_rounds_for(n)):
        walking = state.where(~F.col("done"))
        if walking.isEmpty():
            break
        other = state.select(*[F.col(c).alias(f"o_{c}") for c in state.columns])
        stepped = walking.join(other, F.col("jump") == F.col("o_id")).select(
            "id",
            F.col("o_jump").alias("jump"),
            (F.col("dist") + F.col("o_dist")).alias("dist"),
            F.col("o_done").alias("done"),
            F.col("o_broken").alias("broken"),
        )
        state = state.where("done").unionByName(stepped).checkpoint()
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("level"),
        F.when(F.col("done"), F.col("jump")).alias("top_id"),
        (~F.col("done") | F.col("broken")).alias("broken"),
    )


def subtree_totals(nodes: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Per node: ``descendants`` (nodes below it, any depth) and ``subtree_value``
    (its own ``value`` plus that of all descendants).  NULL for nodes on a cycle.

    Doubling: S_{k+1}(v) = S_k(v) + sum of S_k(u) over nodes u whose 2^k-th ancestor
    is v, where S_k(v) sums the nodes below v at distance < 2^k.  A node on a cycle
    is the 2^K-th ancestor of some node once 2^K >= the node count; no node outside
    a cycle can be, which identifies the cycle nodes.
    """
    edges = _with_tops(_valid_parents(nodes, node, parent).checkpoint())
    own = nodes.select(F.col(node).alias("v_id"), F.col(value).alias("v_value"))
    # ``last`` says that ``up`` is a top: such nodes have nowhere further to go.
    state = edges.join(own, F.col("id") == F.col("v_id")).select(
        "id",
        F.col("parent").alias("up"),
        F.col("t_id").isNotNull().alias("last"),
        F.lit(1).cast("bigint").alias("cnt"),
        F.col("v_value").alias("val"),
    ).checkpoint()
    none = F.lit(0).cast(state.schema["val"].dataType)
    for _ in range(_rounds_for(state.count())):
        below = state.where("up IS NOT NULL")
        if below.isEmpty():
            break
        pushed = below.groupBy(F.col("up").alias("p_id")).agg(F.sum("cnt").alias("p_cnt"), F.sum("val").alias("p_val"))
        ups = state.select(F.col("id").alias("u_id"), F.col("up").alias("u_up"), F.col("last").alias("u_last"))
        climbed = below.where("NOT last").join(ups, F.col("up") == F.col("u_id"))
        climbed = climbed.select("id", F.col("u_up").alias("up"), F.col("u_last").alias("last"), "cnt", "val")
        arrived = state.where("up IS NULL OR last").withColumn("up", F.lit(None).cast(state.schema["up"].dataType))
        state = (
            climbed.unionByName(arrived)
            .join(pushed, F.col("id") == F.col("p_id"), "left")
            .select(
                "id",
                "up",
                "last",
                (F.col("cnt") + F.coalesce("p_cnt", F.lit(0))).alias("cnt"),
                (F.col("val") + F.coalesce("p_val", none)).cast(state.schema["val"].dataType).alias("val"),
            )
            .checkpoint()
        )
    # Jump pointers still set after all rounds lie on cycles (see docstring).
    on_cycle = state.where(F.col("up").isNotNull()).select(F.col("up").alias("c_id")).distinct()
    out = state.join(on_cycle, F.col("id") == F.col("c_id"), "left")
    cyclic = F.col("c_id").isNotNull()
    return out.select(
        F.col("id").alias(node),
        F.when(~cyclic, F.col("cnt") - 1).alias("descendants"),
        F.when(~cyclic, F.col("val")).alias("subtree_value"),
    )
