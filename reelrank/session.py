"""Session helpers: where jobs keep checkpoints and written tables.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a fresh private folder, because there the "cluster" is one
machine.  On a real cluster an unset checkpoint folder is an error: a folder on
one machine's disk would not survive the loss of that machine.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PART_ROWS = 200_000  # rows that one task sorts or groups


def _configured_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is created and registered as
    the checkpoint folder.
    """
    root = _configured_dir(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    root = tempfile.mkdtemp(prefix="reelrank-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Partition count used for range partitioning and blocked jobs."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(1, n)


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into partitions of about ``PART_ROWS`` rows, at least one for each core.

    ``rows`` is the number of rows or an upper bound.  Grouping or joining by ``keys`` needs no
    further shuffle, and a task takes the same memory however large the table is.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PART_ROWS))
    return df.repartition(n, *keys)
