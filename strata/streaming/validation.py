"""Continuous validation of sheet rows as files land.

sheet_rows files are read as a stream with the declared schema. Repeated
lines are dropped by the stream's own de-duplication state, so a line loaded
again in a later file reports once. Each micro-batch validates the rows of
uploaded sheets against the master tables, re-read at every batch, and
writes its errors into a folder named by the batch id, write-once: a batch
replayed after a restart finds its output committed and writes nothing, so
restarts neither lose nor repeat rows. Rows whose upload record has not
arrived wait in a pending snapshot and are validated once it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.sheets import RULES, error_report, flag_rows, sheets_with_all_columns
from strata.plans.storage import committed, read_all_committed, subfolders, write_once
from strata.sources import SCHEMAS, Tables

ERROR_SCHEMA = T.StructType([T.StructField("sheet_id", T.LongType()),
                             T.StructField("line_no", T.LongType()),
                             T.StructField("error_type", T.StringType())])
ROW_SCHEMA = SCHEMAS["sheet_rows"]


def _fresh(t: Tables) -> Tables:
    return Tables(t.spark, {n: t.path(n) for n in SCHEMAS})


def _pending_before(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    names = [n for n in subfolders(spark, f"{out}/pending") if n < name]
    for n in reversed(names):
        found = committed(spark, f"{out}/pending/{n}")
        if found:
            return spark.read.schema(ROW_SCHEMA).parquet(found)
    return None


def _validate(t: Tables, rows: DataFrame, out: str, name: str) -> None:
    """Write errors of rows whose upload is known; park the others as the next pending set."""
    spark = t.spark
    prev = _pending_before(spark, out, name)
    cand = rows if prev is None else rows.unionByName(prev)
    cand = cand.distinct()
    state = _fresh(t)
    known = state.sheet_uploads.select("sheet_id")
    write_once(cand.join(known, "sheet_id", "left_anti"), f"{out}/pending/{name}")
    ready = (cand.join(known, "sheet_id", "left_semi")
             .join(sheets_with_all_columns(state.sheet_uploads), "sheet_id", "left_semi"))
    errors = error_report(flag_rows(ready, state).select("sheet_id", "line_no", *RULES))
    write_once(errors, f"{out}/errors/{name}")


def start_validation_stream(t: Tables, landing: str, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over `landing`; `t` names the master tables and uploads."""
    spark = t.spark
    out = out_dir.rstrip("/")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = (spark.readStream.schema(ROW_SCHEMA).parquet(landing)
            .filter(F.col("modify_type").isNotNull())
            .dropDuplicates(["sheet_id", "line_no"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ROW_SCHEMA.fieldNames()).persist()
        try:
            _validate(t, rows, out, f"{batch_id:012d}-b")
        finally:
            rows.unpersist()

    w = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def flush_pending(t: Tables, out_dir: str) -> None:
    """Validate waiting rows whose upload record has arrived since the last batch."""
    spark = t.spark
    out = out_dir.rstrip("/")
    names = subfolders(spark, f"{out}/pending")
    if names:
        batch = names[-1].split("-")[0]
        turn = sum(n.startswith(f"{batch}-f") for n in names)
        _validate(t, spark.createDataFrame([], ROW_SCHEMA), out, f"{batch}-f{turn:06d}")


def run_validation_stream(t: Tables, landing: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Process everything landed so far, then return the whole error report."""
    q = start_validation_stream(t, landing, out_dir, checkpoint, available_now=True)
    q.awaitTermination()
    flush_pending(t, out_dir)
    return stream_errors(t.spark, out_dir)


def stream_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """All error rows written by the stream so far."""
    return read_all_committed(spark, f"{out_dir.rstrip('/')}/errors", ERROR_SCHEMA)
