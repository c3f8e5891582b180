"""Laws of the operators: numbering, inversion, approximation and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import deploy
from strata.operators.numbering import number_within
from strata.sources import Tables


def test_numbering_matches_window_for_any_split(spark):
    rows = [(g, k, f"v{k % 3}") for g in (1, 2, 3) for k in range(40 if g == 1 else 5)]
    rows += [(1, 7, "v1"), (1, 7, "v1")]  # a repeated row gets consecutive numbers
    df = spark.createDataFrame(rows, "g long, k long, v string")
    expected = (df.withColumn("n", F.row_number().over(
        Window.partitionBy("g").orderBy("k", "v"))).select("g", "k", "v", "n"))
    for parts in (1, 3, 7):
        got = number_within(df.repartition(parts), ["g"], [F.col("k"), F.col("v")], "n",
                            partitions=parts)
        assert sorted(got.select("g", "k", "v", "n").collect()) == sorted(expected.collect())


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Tables.at(spark, os.path.join(data_dir, "sf0.001"))


def test_invert_twice_is_identity(small):
    d = small.build_changes
    twice = deploy.invert_detail(deploy.invert_detail(d, "exact"), "exact")
    a = sorted(d.select("detail_id", "value_new", "value_old").collect())
    b = sorted(twice.select("detail_id", "value_new", "value_old").collect())
    assert a == b


def test_numbering_of_many_rows_with_payload(spark):
    rows = spark.range(300_000).selectExpr("id % 3 as g", "hash(id) as k", "id",
                                           "repeat(cast(id as string), 9) as payload")
    got = number_within(rows, ["g"], [F.col("k").asc(), F.col("id").asc()], "n")
    found = got.groupBy("g").agg(F.count_distinct("n").alias("d"), F.min("n").alias("lo"),
                                 F.max("n").alias("hi")).collect()
    assert {tuple(r)[1:] for r in found} == {(100_000, 1, 100_000)}
