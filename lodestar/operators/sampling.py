"""Exact-size stratified sampling without replacement.

Every row gets a pseudo-random key from a hash of (seed, row id), so the sample
depends only on the seed and the data, never on partitioning or retries.  The
sample of a stratum is the ``k`` rows with the smallest keys, which is a uniform
sample without replacement.  To avoid sorting a whole (possibly huge) stratum in
one task, rows are first filtered by a per-stratum key threshold chosen so that
at least ``k`` survive (the threshold is raised if a stratum falls short).  The
survivors are counted in key buckets; all buckets below the one holding the k-th
key are taken whole, and only that boundary bucket is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import fits_broadcast

_UNIT = float(1 << 53)
_BUCKETS = 1024


def hash_uniform(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) determined by the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def stratified_sample(
    df: DataFrame, stratum: str, row_id: str, fraction: float, seed: int, max_rounds: int = 20
) -> DataFrame:
    """Exactly ceil(fraction x n) distinct rows of each stratum of n rows.

    ``row_id`` must identify rows uniquely.  NULL strata form one stratum.  The whole
    population is written once, so ``df`` should have few columns: sample ids, and fetch
    the rest for these.
    """
    # Scanned several times: for sizes, key buckets and the final pick.
    keyed = df.withColumn("_u", hash_uniform(seed, row_id)).checkpoint()
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    plan = sizes.select(
        stratum,
        F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint").alias("_k"),
        "_n",
    )
    # Expected survivors k + several standard deviations; exact for tiny strata.
    plan = plan.withColumn(
        "_t",
        F.least(F.lit(1.0), (F.col("_k") + F.lit(4.0) * F.sqrt(F.col("_k")) + F.lit(16.0)) / F.col("_n")),
    )
    for _ in range(max_rounds):
        thresholds = plan.select(F.col(stratum).alias("_s"), "_k", "_t")
        small = fits_broadcast(thresholds)
        cand = keyed.join(F.broadcast(thresholds) if small else thresholds, keyed[stratum].eqNullSafe(F.col("_s")))
        cand = cand.where(F.col("_u") < F.col("_t")).withColumn(
            "_b", F.least(F.floor(F.col("_u") / F.col("_t") * _BUCKETS), F.lit(_BUCKETS - 1)).cast("int")
        )
        buckets = cand.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
        # One row per (stratum, bucket): find the bucket holding each stratum's k-th key.
        w = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = buckets.withColumn("_upto", F.sum("_c").over(w)).withColumn("_before", F.col("_upto") - F.col("_c"))
        totals = cum.groupBy("_s").agg(F.max("_upto").alias("_got"), F.first("_k").alias("_k"))
        short = thresholds.join(totals, thresholds["_s"].eqNullSafe(totals["_s"]), "left").where(
            F.coalesce(F.col("_got"), F.lit(0)) < thresholds["_k"]
        ).count()
        if short == 0:
            cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))).select(
                F.col("_s").alias("_cs"), F.col("_b").alias("_cb"), (F.col("_k") - F.col("_before")).alias("_need")
            )
            marked = cand.join(F.broadcast(cut) if small else cut, F.col("_s").eqNullSafe(F.col("_cs")))
            below = marked.where(F.col("_b") < F.col("_cb"))
            edge = marked.where(F.col("_b") == F.col("_cb"))
            # Only the boundary bucket (about 1/_BUCKETS of the candidates) is ranked.
            wr = Window.partitionBy("_s").orderBy("_u", row_id)
            edge = edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= F.col("_need")).drop("_r")
            return below.unionByName(edge).drop("_u", "_s", "_k", "_t", "_b", "_cs", "_cb", "_need")
        plan = plan.withColumn("_t", F.least(F.lit(1.0), F.col("_t") * 2))
    raise RuntimeError("stratified_sample: thresholds did not converge")
