"""A client that owns a third of all rows is split over several tasks in joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import example_state
from strata.operators.effective import chain_values
from strata.operators.sheets import sheet_row_flags
from strata.sources import Tables

ROWS = 300_000
# Thresholds small enough for the test's rows; no side may be broadcast.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "256k",
    "spark.sql.files.openCostInBytes": "16k",
}


@pytest.fixture
def small_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _executed_plan(df):
    df = df.select(F.sum(F.xxhash64(*df.columns).cast("double")))
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_inherited_values_split_a_large_client(spark, small_thresholds, tmp_path):
    t = Tables.at(spark, example_state.write(spark, str(tmp_path / "tables")))
    client = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).cast("bigint")
    spark.range(ROWS).select(
        F.lit(2).alias("level"), F.col("id").alias("entity_id"),
        F.lit(None).cast("bigint").alias("procedure_id"), client.alias("client_id"),
        F.col("id").alias("plan_id")).write.parquet(str(tmp_path / "scopes"))
    scopes = spark.read.parquet(str(tmp_path / "scopes"))
    assert "skew=true" in _executed_plan(chain_values(scopes, t))


def test_sheet_rows_split_a_common_client_name(spark, small_thresholds, tmp_path):
    t = Tables.at(spark, example_state.write(spark, str(tmp_path / "tables")))
    line = t.sheet_rows.filter("line_no = 1").drop("line_no", "client_name", "treatment_code")
    name = F.when(F.col("id") % 3 == 0, "Acme").otherwise(F.concat(F.lit("Client "), "id"))
    spark.range(ROWS).select(
        F.col("id").alias("line_no"), name.alias("client_name"),
        F.col("id").cast("string").alias("treatment_code")).crossJoin(
        F.broadcast(line)).write.parquet(str(tmp_path / "rows"))
    flags = sheet_row_flags(t.repoint(sheet_rows=str(tmp_path / "rows")))
    assert "skew=true" in _executed_plan(flags)
