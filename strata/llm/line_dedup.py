"""Removes lines that repeat across documents, remembering lines in levelled sorted runs.

A run is a table of (line_key, n_docs, keeper) sorted by key: in how many documents a line was
seen, and the largest doc_id among them. Each batch of documents adds one run; after `fanout` runs
of a level they are merged into one run of the next level, so that few runs exist at any time and
every row is rewritten once a level. Lines are then anti-joined against the runs' repeated keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line: Column, min_chars: int) -> Column:
    """Hash of the line without white space at its ends and A-Z lower-cased; null if too short."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    plain = F.octet_length(bare) == F.length(bare)
    lowered = F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.length(bare) >= min_chars, F.xxhash64(lowered))


class LineRuns:
    """Levelled sorted runs of line keys."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Adds a batch of (doc_id, line_key), each pair once, as a run; compacts full levels."""
        run = keys.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_docs"),
                                           F.max("doc_id").alias("keeper"))
        self.levels[0].append(cut(run.sortWithinPartitions("line_key")))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(cut(_merge(runs).sortWithinPartitions("line_key")))
                runs.clear()

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines seen in at least min_docs documents: line_key, keeper."""
        runs = [run for level in self.levels for run in level]
        return _merge(runs).where(F.col("n_docs") >= min_docs).select("line_key", "keeper")


def _merge(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.unionByName, runs).groupBy("line_key").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def dedup_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3,
                batches: int = 4, fanout: int = 2) -> DataFrame:
    """documents with text replaced by its kept lines, and n_lines and n_dropped (long).

    A line of at least min_chars characters (without white space at its ends, A-Z lower-cased)
    found in at least min_docs documents stays only in the largest doc_id that holds it; all
    copies there stay. A null or empty text is one empty line and comes back empty. Each row
    counts as a document, also if rows repeat a doc_id; rows with a null doc_id keep their lines
    and lend none. Other columns pass through.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.array_distinct(F.filter(F.transform(lines, lambda x: _key(x, min_chars)),
                                     lambda k: k.isNotNull()))
    held = cut(documents.where("doc_id is not null").select("doc_id", keys.alias("line_keys"))
               .where(F.size("line_keys") > 0))
    pairs = held.select("doc_id", F.explode("line_keys").alias("line_key"))
    runs = LineRuns(fanout)
    for b in range(batches):
        runs.add(pairs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == b))
    repeated = cut(runs.repeated(min_docs))
    gone = (pairs.join(repeated, "line_key").where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("line_key").alias("_gone")))
    kept = F.filter(lines, lambda x: ~F.coalesce(
        F.array_contains("_gone", _key(x, min_chars)), F.lit(False)))
    joined = documents.join(gone.withColumnRenamed("doc_id", "_gone_id"),
                            F.col("doc_id") == F.col("_gone_id"), "left").drop("_gone_id")
    parts = joined.withColumn("_kept", F.when(F.col("_gone").isNull(), lines).otherwise(kept))
    return (parts.withColumn("n_lines", F.size(lines).cast("bigint"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n")).drop("_kept", "_gone"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of lines, how many were dropped, and a digest of what stayed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return dedup_lines(documents.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)
        .alias("kept_sha256"))
