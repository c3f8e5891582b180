"""Mixes sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, again from the start when it has served
all. A document's virtual finish time is the number of words its source has served with it,
divided by the source's target: all sources advance at the pace of their targets, and at time 1
each has served its target and all together the budget. Sorted by that time, the documents form
the mix, cut off at time 1; a document being served then counts with the words served so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import cut

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   repeats: int) -> DataFrame:
    """Per source (source, source_size) its target: share of all words by weight.

    Sources in code point order, null last, take the weights in turn. No target exceeds `repeats`
    times its source; what exceeds it goes to the others by weight. In the order in which sources
    reach that limit as the common level rises, the level is the first that the next source bears.
    One row for each source is handled in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    rising = Window.orderBy("_bears", F.col("source").asc_nulls_last())
    limit = F.col("source_size") * float(repeats)
    rows = (sizes.withColumn("_weight", weight).withColumn("_bears", limit / F.col("_weight"))
            .withColumn("_budget", F.sum("source_size").over(everything) * share)
            .withColumn("_full", F.sum(limit).over(rising.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)) - limit)
            .withColumn("_rest", F.sum("_weight").over(rising.rowsBetween(
                Window.currentRow, Window.unboundedFollowing)))
            .withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_rest")))
    level = F.min(F.when(F.col("_level") <= F.col("_bears"),
                         F.struct("_full", "_level"))).over(everything)["_level"]
    return rows.withColumn("target", F.least(
        limit, F.coalesce(level * F.col("_weight"), limit))).select(
        "source", "source_size", "target")


def served_before(queue: DataFrame, rows_a_part: int) -> DataFrame:
    """Adds `before`: the words that earlier documents of the same source have, in queue order.

    The order is by a hash, so its leading bits cut every source into parts of even size; each
    part adds up its own rows, starting from the total of the parts before it.
    """
    bits = max(0, math.ceil(math.log2(max(1, queue.count() / rows_a_part))))
    part = F.expr(f"shiftrightunsigned(_turn, {64 - bits})") if bits else F.lit(0).cast("bigint")
    queue = queue.withColumn("_part", part)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = queue.groupBy("source", "_part").agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_s"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("source", "_part").orderBy("_turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = queue.join(starts, F.col("source").eqNullSafe(F.col("_s"))
                        & (F.col("_part") == F.col("_p")))
    return joined.withColumn("before", F.col("_start") + F.sum("size").over(inside)
                             - F.col("size")).drop("_s", "_p", "_part", "_start")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, repeats: int = 2, seed: int = 7,
                rows_a_part: int = 4000) -> DataFrame:
    """The schedule of the mix, sorted by virtual finish time; one row for each document.

    Returns doc_id, source, size (words), source_size, target, taken and finish. taken counts
    words with repeats: 0 for documents the mix never reaches, at most `repeats` times the size.
    Null and empty texts have size 0. The order depends on seed and doc_id alone, so reruns
    agree. Other columns of documents are not read.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    queue = cut(documents.select("doc_id", "source", size.alias("size"))
                .withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id")))
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "_of")
    rows = served_before(queue, rows_a_part).join(
        F.broadcast(targets) if sizes.count() <= 100_000 else targets,
        F.col("source").eqNullSafe(F.col("_of"))).drop("_of", "_turn")

    def served(turn: int) -> Column:
        start = F.col("before") + F.col("source_size") * turn
        return F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start))

    taken = sum((served(k) for k in range(1, repeats)), served(0))
    finish = F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target"))
    return (rows.withColumn("taken", taken.cast("bigint")).withColumn("finish", finish)
            .drop("before").orderBy("finish", "doc_id"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each, for sources weighing 3, 1, 2 in turn."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken",
                                         "source", "finish")
