"""Session-level settings shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Largest lookup side, in rows, that the joins broadcast.  Larger sides are joined
# with a shuffle.  Override per session with ``spark.conf.set(BROADCAST_ROWS_KEY, n)``.
BROADCAST_ROWS_KEY = "lodestar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


# Largest estimated size of a broadcast lookup side, in bytes.
BROADCAST_BYTES_KEY = "lodestar.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_row_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_ROWS_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def broadcast_byte_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_BYTES_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staging data, checkpoints and scratch tables go below it, so every executor
    sees them and they survive the loss of any one machine.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder all executors share "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lodestar-{name}-{uuid.uuid4().hex[:12]}"
