"""The validation stream equals the batch report across restarts, repeats and late uploads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import example_state
from strata.operators.sheets import validation_errors
from strata.sources import SCHEMAS, Tables
from strata.streaming.validation import run_validation_stream, stream_errors


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sheet_rows"])


def test_stream_restart_repeat_and_late_upload(spark, tmp_path):
    folder = example_state.write(spark, str(tmp_path / "tables"))
    t = Tables.at(spark, folder)
    sheet = example_state.SHEET
    # A second sheet whose upload record arrives after its rows (made-up rows).
    late = [(2, n, *r[2:]) for n, r in enumerate(sheet[:3], start=1)]
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")

    _rows(spark, sheet[:4] + late).write.parquet(os.path.join(landing, "f1"))
    first = run_validation_stream(t, f"{landing}/*", out, ckpt)
    assert first.filter(F.col("sheet_id") == 2).count() == 0

    # The late upload lands, then a file repeating two lines and adding the rest.
    upload = spark.createDataFrame(
        [(2, "late.xlsx", "tester", example_state.T0, "T-2", example_state.HEADER)],
        SCHEMAS["sheet_uploads"])
    upload.write.mode("append").parquet(t.path("sheet_uploads"))
    _rows(spark, sheet[2:]).write.parquet(os.path.join(landing, "f2"))
    run_validation_stream(t, f"{landing}/*", out, ckpt)

    got = sorted(tuple(r) for r in stream_errors(spark, out).collect())
    batch_t = Tables.at(spark, folder).replace(sheet_rows=_rows(spark, sheet + late))
    want = sorted(tuple(r) for r in validation_errors(batch_t).collect())
    assert got == want
    assert len(got) == len(set(got))

    # Restarting with nothing new changes nothing.
    run_validation_stream(t, f"{landing}/*", out, ckpt)
    assert sorted(tuple(r) for r in stream_errors(spark, out).collect()) == want
