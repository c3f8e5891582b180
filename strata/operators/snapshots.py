"""Comparison of dated report snapshots, and the history they make."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def snapshot_diff(snapshots: DataFrame, date_from: dt.date | None = None,
                  date_to: dt.date | None = None) -> DataFrame:
    """Scopes whose program type differs between two snapshot dates.

    Without dates, the second latest is compared with the latest; a table with
    one date then has no differences. A scope present on one date only has a
    null type for the other; of repeated rows the largest type counts. Both
    dates are read in one pass and grouped by scope, without a join.
    """
    latest = [r[0] for r in snapshots.select("snapshot_date").distinct()
              .orderBy(F.col("snapshot_date").desc()).limit(2).collect()]
    latest = latest or [dt.date(1970, 1, 1)]  # of an empty table no date has rows
    before, after = date_from or latest[-1], date_to or latest[0]

    def type_on(day: dt.date):
        return F.max(F.when(F.col("snapshot_date") == F.lit(day), F.col("program_type")))

    return (snapshots.filter(F.col("snapshot_date").isin(before, after))
            .groupBy("level", "entity_id", "procedure_id")
            .agg(type_on(before).alias("type_before"), type_on(after).alias("type_after"))
            .filter(~F.col("type_before").eqNullSafe(F.col("type_after"))))


def program_type_periods(snapshots: DataFrame) -> DataFrame:
    """For each scope the periods in which its program type stayed the same.

    A period is a longest run of successive snapshot dates with the scope present and of one type; a
    date without the scope ends it. Of repeated rows the largest type counts. All steps after the
    first exchange work within a scope, which has one row for each date.
    """
    scope = ["level", "entity_id", "procedure_id"]
    dates = snapshots.select("snapshot_date").distinct()  # one row for each date
    nth = F.row_number().over(Window.orderBy("snapshot_date"))
    latest = F.max("snapshot_date").over(Window.partitionBy())
    dates = dates.select("snapshot_date", nth.alias("_nth"), latest.alias("_latest"))
    days = (snapshots.select(*scope, "snapshot_date", "program_type").repartition(*scope)
            .groupBy(*scope, "snapshot_date").agg(F.max("program_type").alias("program_type"))
            .join(F.broadcast(dates), "snapshot_date"))
    # Within a run of one type, dates and rows advance together.
    run = F.col("_nth") - F.row_number().over(
        Window.partitionBy(*scope, "program_type").orderBy("snapshot_date"))
    return (days.withColumn("_run", run).groupBy(*scope, "program_type", "_run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
                 F.count(F.lit(1)).alias("n_snapshots"), F.max("_latest").alias("_latest"))
            .select(*scope, "valid_from", "valid_to", "program_type", "n_snapshots",
                    (F.col("valid_to") == F.col("_latest")).alias("is_current")))


def latest_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Changes of program type between the two latest snapshots."""
    return snapshot_diff(spark.read.parquet(f"{root}/report_snapshots.parquet"))
