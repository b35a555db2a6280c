"""A table kept as numbered, immutable versions in one folder.

Each merge writes a complete new version ``<table>/v=<n>``; Spark's job commit
leaves a ``_SUCCESS`` marker only when every task's output is in place, so a
version without the marker (a run that stopped part-way) is ignored and the
next run writes that number again.  Readers always take the highest complete
version.  Paths go through Hadoop's FileSystem, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    fs, root, jvm = filesystem(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                try:
                    found.append(int(name[len(PREFIX):]))
                except ValueError:
                    continue
    return sorted(found)


def version_path(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{n:08d}"


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    versions = complete_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(version_path(table, versions[-1]))


def write_version(df: DataFrame, table: str, n: int) -> str:
    """Write ``df`` as version ``n`` (replacing an uncommitted attempt) and return its path."""
    target = version_path(table, n)
    df.write.mode("overwrite").parquet(target)
    return target
