"""The current-ratings table as a base snapshot plus a log of per-batch changes.

Neither a stream nor a daily load can afford to rewrite the whole table for
every batch.  Instead each batch writes only its own rows, already reduced to
the latest delivery per (member, film), to ``<table>/log/batch=<id>``; the
write overwrites that one folder, so a batch replayed after a failure replaces
its own rows.  Readers take only batch folders whose ``_SUCCESS`` marker shows
a committed write, and keep the latest (ts, received_at) per pair over the
newest base snapshot and every committed batch after it; because that choice
is a max, the order in which batches arrived or were replayed does not matter.

A table is fed either by one stream (batch ids are the stream's) or by batch
loads (each takes the next free id), not by both.

``compact`` folds the log into a new base snapshot ``<table>/base/v=<last
batch id>`` (committed with Spark's ``_SUCCESS`` marker); later reads skip the
folded batches.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ratings import latest_per_pair
from reelrank.sources import versioned

COLUMNS = ["user_id", "item_id", "rating", "ts", "received_at"]
LOG_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint, received_at timestamp, batch long"


def write_batch(rows: DataFrame, table: str, batch_id: int, most: int | None = None) -> None:
    """Write one batch's latest row per pair (replacing an earlier attempt of the batch).

    ``most``: an upper bound of the batch's rows, where one is known without counting them.
    """
    latest_per_pair(rows.select(*COLUMNS), most).write.mode("overwrite").parquet(f"{table}/log/batch={batch_id}")


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of log batches whose write was committed."""
    fs, root, jvm = versioned.filesystem(spark, f"{table}/log")
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                try:
                    found.append(int(name[len("batch="):]))
                except ValueError:
                    continue
    return sorted(found)


def next_batch_id(spark: SparkSession, table: str) -> int:
    """The id a batch load writes next (an uncommitted attempt's id is reused)."""
    done = committed_batches(spark, table)
    return (done[-1] + 1) if done else 0


def _log(spark: SparkSession, table: str, after: int = -1) -> DataFrame | None:
    ids = [b for b in committed_batches(spark, table) if b > after]
    if not ids:
        return None
    paths = [f"{table}/log/batch={b}" for b in ids]
    return spark.read.schema(LOG_SCHEMA).option("basePath", f"{table}/log").parquet(*paths)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current ratings: latest per pair over the base snapshot and later log batches."""
    parts = []
    through = -1
    bases = versioned.complete_versions(spark, f"{table}/base")
    if bases:
        through = bases[-1]
        parts.append(spark.read.parquet(versioned.version_path(f"{table}/base", through)).select(*COLUMNS))
    log = _log(spark, table, after=through)
    if log is not None:
        parts.append(log.select(*COLUMNS))
    if not parts:
        return spark.createDataFrame([], ", ".join(LOG_SCHEMA.split(", ")[:-1]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return latest_per_pair(rows)


def compact(spark: SparkSession, table: str) -> int | None:
    """Fold every logged batch into a new base snapshot; returns its batch id."""
    done = committed_batches(spark, table)
    if not done:
        return None
    last = done[-1]
    snapshot = read_current(spark, table)
    versioned.write_version(snapshot, f"{table}/base", int(last))
    return int(last)
