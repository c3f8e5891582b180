"""Write-once outputs that survive a stopped job.

Each output of a job lives in its own folder. A write goes to a fresh
attempt folder inside it and is committed when Spark writes _SUCCESS, so a
rerun after a stop sees which outputs are complete, reuses them, and writes
only what is missing. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt under `folder`, or None (the first in name order if several)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            sub = st.getPath()
            if fs.exists(sub.suffix("/_SUCCESS")):
                done.append(sub.toString())
    return sorted(done)[0] if done else None


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None,
               order_by: list[str] | None = None, tasks: int | None = None) -> str:
    """Write df into a new attempt under `folder` unless one is already committed.

    `partition_by` makes a folder for each value. Many folders take long even if they hold few bytes,
    by which Spark would give them to few tasks: `tasks` shares them out. `order_by` keeps the rows
    of a value together in few files instead, whose statistics let readers skip the rest.
    """
    spark = df.sparkSession
    found = committed(spark, folder)
    if found:
        return found
    target = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    if partition_by:
        # Few tasks write to each folder; the hash splits a folder with many rows over several.
        keys = [*partition_by, F.xxhash64(*df.columns)]
        df = df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    elif order_by:
        df = (df.repartitionByRange(*order_by, F.xxhash64(*df.columns))
              .sortWithinPartitions(*order_by))
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def read_committed(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    found = committed(spark, folder)
    if not found:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(found)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under `folder` (empty when it does not exist)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def read_all_committed(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Union of the committed attempts of every output folder under `folder`."""
    paths = [c for c in (committed(spark, f"{folder.rstrip('/')}/{name}")
                         for name in subfolders(spark, folder)) if c]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
