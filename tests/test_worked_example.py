"""End to end on the hand-made state: report, validation, import, deploy and rollback."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import example_state
from strata.operators import sheets
from strata.plans.storage import committed
from strata.sources import Tables

AT = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    folder = example_state.write(spark, str(tmp_path_factory.mktemp("example")))
    return Tables.at(spark, folder)


def test_sheet_errors(state):
    counts = sheets.sheet_row_counts(state.sheet_rows).collect()[0]
    assert (counts.total_rows, counts.empty_rows, counts.kept_rows) == (7, 1, 6)
    errors = {(r.line_no, r.error_type) for r in sheets.error_report(
        sheets.sheet_row_flags(state)).collect()}
    assert errors == {
        (5, "Plan"),
        (6, "Client"), (6, "DI Savings"), (6, "Incentive Type Parameters"), (6, "Ticket"),
        (7, "Hierarchy"), (7, "Incentive Type"), (7, "Incentive Type Parameters"),
        (7, "Modify Type"), (7, "Plan"), (7, "Treatment"),
    }


def _ops(changes):
    return {r.operation: r.n for r in changes.groupBy("operation")
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def _amounts(t):
    return {(r.tier_id, r.procedure_id): (r.amount, r.modified_reason)
            for r in t.tier_amounts.filter(F.col("is_active")).collect()}


def _settings(t):
    return sorted((r.level, r.entity_id, r.procedure_id or 0, r.setting_id, r.setting_value)
                  for r in t.setting_overrides.collect())
