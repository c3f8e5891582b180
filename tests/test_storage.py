"""How outputs of many sheets, builds or clients are laid out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import example_state
from strata.plans.storage import committed, subfolders, write_once

AT = dt.datetime(2026, 6, 1)


def test_ordered_output_keeps_values_together_in_few_files(spark, tmp_path):
    rows = spark.range(3000).select((F.col("id") % 300).alias("sheet_id"), "id")
    path = write_once(rows, str(tmp_path / "rows"), order_by=["sheet_id"])
    files = spark.read.parquet(path).withColumn("file", F.input_file_name())
    assert files.select("sheet_id", "id").exceptAll(rows).isEmpty() and files.count() == 3000
    assert subfolders(spark, path) == [] and files.select("file").distinct().count() <= 8
    spans = sorted(tuple(r) for r in files.groupBy("file").agg(
        F.min("sheet_id"), F.max("sheet_id")).drop("file").collect())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_folders_are_shared_out_among_tasks(spark, tmp_path):
    rows = spark.range(300).select((F.col("id") % 60).alias("build_id"), "id")
    path = write_once(rows, str(tmp_path / "rows"), ["build_id"], tasks=6)
    files = spark.read.parquet(path).withColumn("task", F.regexp_extract(
        F.input_file_name(), r"part-(\d+)", 1))
    assert len(subfolders(spark, path)) == 60 and files.count() == 300
    assert files.select("task").distinct().count() == 6
