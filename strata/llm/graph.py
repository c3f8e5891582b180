"""Connected components, and comparison of all members of large groups in bounded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): rows (node, root), for linked nodes only.

    Every round points each node at one neighbour and merges the two, so the graph shrinks until
    no link is left. The first rounds prefer the smallest id, which folds stars in one round;
    later ones prefer by a hash that changes, which folds long chains quickly. All steps are
    joins and partial aggregations of written tables, so a node with a huge number of links can
    be split. Null ends and links of a node to itself are ignored.
    """
    links = cut(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
                .where("a <> b").distinct())
    maps, turn = [], 0
    while not links.isEmpty():
        rank = (lambda c: F.struct(F.col(c))) if turn < 2 else (
            lambda c, t=turn: F.struct(F.xxhash64(F.lit(t), F.col(c)), F.col(c)))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        name = best.schema["best"].dataType.names[-1]
        step = cut(best.select(F.col("a").alias("node"), F.when(
            F.col("best") < rank("a"), F.col(f"best.{name}")).otherwise(F.col("a")).alias("root")))
        maps.append(step)
        for end in ("a", "b"):
            links = links.join(step.select(F.col("node").alias(end), F.col("root").alias("_to")),
                               end).drop(end).withColumnRenamed("_to", end)
        links = cut(links.select("a", "b").where("a <> b").distinct())
        turn += 1
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = maps.pop()
    while maps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("_to"))
        found = (maps.pop().join(later, "root", "left")
                 .select("node", F.coalesce("_to", "root").alias("root")))
        found = cut(found)
    return found


def block_pairs(members: DataFrame, group: list[str], by: str, size: int) -> DataFrame:
    """Copies of members such that any two of a group meet in a block of at most about 2 * size.

    A group of up to `size` members is one block. A larger one is cut by a hash of `by` into
    parts, and every pair of parts makes a block. Adds part, part_a and part_b; a block is
    (group, part_a, part_b), and its new pairs are those between part_a and part_b.
    """
    counts = cut(members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
                 .select(*group, F.ceil(F.col("_n") / size).cast("int").alias("_parts"))
                 .where("_parts > 1"))
    cut_up = members.join(counts, group, "left").withColumn(
        "_parts", F.coalesce("_parts", F.lit(1)))
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(by)), F.col("_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (cut_up.withColumn("part", part).withColumn("_other", other)
            .withColumn("part_a", F.least("part", "_other"))
            .withColumn("part_b", F.greatest("part", "_other")).drop("_parts", "_other"))
