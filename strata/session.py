"""Spark session settings and the shared work folder.

Jobs that write (builds, deploys, snapshots, stream output) put their files
under the cluster's checkpoint folder, `spark.checkpoint.dir`, which is a
shared file system on a cluster. A folder is only created for a local
session that has none, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for: AQE re-plans joins from runtime sizes
# (broadcast only below the threshold, skewed partitions split), ANSI casts
# fail loudly, and timestamps carry no time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Deletes the shuffle files of a query as soon as it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the checkpoint root for job output; `fresh` adds a unique run id."""
    root = checkpoint_root(spark)
    segs = ["strata", *parts] + ([uuid.uuid4().hex] if fresh else [])
    if root.startswith("file:"):
        return "file:" + os.path.join(root[len("file:"):], *segs)
    return "/".join([root.rstrip("/"), *segs])


def exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Spark output (with _SUCCESS) is at path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def cut(df):
    """Materialise a DataFrame reused by several branches of a plan.

    The rows are written once as Parquet into a fresh folder under the shared
    checkpoint folder and read back: later branches read the written rows
    instead of recomputing the subplan, and a lost executor does not take the
    lineage with it. (A reliable RDD checkpoint would compute the plan twice.)
    """
    spark = df.sparkSession
    path = work_dir(spark, "cut", fresh=True)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")  # once the rows are written, nothing reads them again
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
