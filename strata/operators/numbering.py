"""Row numbers within groups without a per-group window.

A window partitioned by group puts each group in one task, so a sheet
holding a third of all rows would be numbered by one core. Instead the rows
are range-partitioned on (group, order), which splits a large group across
many balanced tasks; each task counts its rows per group, a small per
(partition, group) summary gives each task its starting offset, and the
number is that offset plus the position inside the task. The arranged rows are
written once and both steps read them: range partitioning samples its input,
so arranging the rows a second time could draw other bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut


def number_within(df: DataFrame, group: list[str], order: list[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Adds `name`, numbering rows 1..n inside each group in `order`.

    `order` must make the order total up to identical rows, so that numbers
    do not depend on how the input is split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group] + order
    ranged = cut(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    summary = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets.select(
        offsets["_pid"].alias("_opid"), *[offsets[g].alias(f"_o_{g}") for g in group],
        "_first", "_offset"),
        [ranged["_pid"] == F.col("_opid")]
        + [ranged[g].eqNullSafe(F.col(f"_o_{g}")) for g in group])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                              .cast("bigint"))
            .drop("_pid", "_mid", "_opid", "_first", "_offset",
                  *[f"_o_{g}" for g in group]))
