"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest
    reachable node.

    Every round, each node takes the smallest label among its neighbours, and then its
    label's own label, so that labels travel twice as far each time.  A label can be
    shared by most nodes: labels are therefore made distinct before they are looked up,
    and only those that change are joined back, in ``SALTS`` copies, so that the nodes of a
    label are spread over as many tasks.  Each round's labels are checkpointed.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select("other", "node")).where("node <> other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        moved = moved.checkpoint()
        used = moved.select(F.col("component").alias("label")).distinct()
        jumps = used.join(moved.select(F.col("node").alias("label"), F.col("component").alias("further")), "label")
        jumps = jumps.where("further < label").withColumn("j_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("node"), F.lit(SALTS))
        step = (
            moved.withColumn("salt", salt)
            .join(jumps, (F.col("component") == F.col("label")) & (F.col("salt") == F.col("j_salt")), "left")
            .select("node", "was", F.coalesce("further", "component").alias("component"))
            .checkpoint()
        )
        labels = step.select("node", "component")
        if step.where("component <> was").isEmpty():
            return labels
