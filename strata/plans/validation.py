"""Batch validation of every uploaded sheet, with its reports written as tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


from strata.operators.sheets import (
    check_sheet_columns,
    column_status_counts,
    sheet_row_counts,
    validation_errors,
)
from strata.plans.storage import write_once
from strata.sources import Tables


@dataclass
class ValidationOutput:
    columns: str
    column_counts: str
    row_counts: str
    errors: str


def validate_sheets(t: Tables, out_dir: str) -> ValidationOutput:
    """Column check, per-sheet row counts and the row error report, each written once.

    Sheets missing a required column get their column report but no row
    errors; the error report does not depend on row order or repeated loads.
    """
    out = out_dir.rstrip("/")
    checks = check_sheet_columns(t.sheet_uploads)
    cols = write_once(checks, f"{out}/column_check")
    counts = write_once(column_status_counts(t.spark.read.parquet(cols)), f"{out}/column_counts")
    rows = write_once(sheet_row_counts(t.sheet_rows), f"{out}/row_counts")
    errors = write_once(validation_errors(t), f"{out}/errors")
    return ValidationOutput(cols, counts, rows, errors)


def read_errors(t: Tables, out: ValidationOutput) -> DataFrame:
    return t.spark.read.parquet(out.errors).select("sheet_id", "line_no", "error_type")


__all__ = ["ValidationOutput", "read_errors", "validate_sheets"]
