"""Releases in one pass equal the same builds taken one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import diff, spark_rows
from strata.jobs import release_ledger
from strata.operators.builds import headers, next_build_id, pending_build_conflicts
from strata.plans.storage import committed

AT = dt.datetime(2027, 1, 1)
KEY = ["level", "entity_id", "procedure_id", "setting_id"]


def state(t):
    """Everything of the live state but the numbers of new amount rows."""
    overrides = spark_rows(t.setting_overrides.select(*KEY, "setting_value", "modified_reason"))
    amounts = spark_rows(t.tier_amounts.select("tier_id", "procedure_id", "amount", "nominal_amount",
                                               "is_active", "modified_reason"))
    ledger = spark_rows(t.change_builds.select("build_id", "is_deployed", "date_last_deployed",
                                               "date_last_rolled_back", "ticket"))
    return overrides, amounts, ledger


def assert_same(a, b):
    for x, y in zip(state(a), state(b)):
        assert x == y, diff(x, y)


def test_conflicts_of_a_key_that_many_builds_share(spark, sf001):
    """60 made-up builds all change one key, in three ways, and each changes a key of its own."""
    t = release_ledger(spark, sf001)
    head, row = t.change_builds.limit(1), t.build_changes.limit(1)
    ids = spark.range(60).withColumnRenamed("id", "n")
    heads = head.crossJoin(ids).withColumn("build_id", F.col("n")).withColumn(
        "is_deployed", F.col("n") == 59)
    rows = row.crossJoin(ids).withColumn("build_id", F.col("n")).withColumn("detail_id", F.col("n"))
    shared = rows.withColumn("value_new", F.when(F.col("n") % 3 > 0, (F.col("n") % 3).cast("string")))
    own = rows.withColumn("entity_id", -1 - F.col("n"))
    got = pending_build_conflicts(t.replace(
        change_builds=heads.select(t.change_builds.columns),
        build_changes=shared.unionByName(own).select(t.build_changes.columns))).collect()
    assert {tuple(r) for r in got} == {(a, b, 1, int(a % 3 != b % 3))
                                       for a in range(59) for b in range(a + 1, 59)}
