"""Turns raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept and sf_dir the
folder of the tables, and returns documents with the same columns. Columns that a stage doesn't
know pass through unchanged, whatever their names. Null and empty texts have no language and go in
the first stage. Rows that repeat a doc_id are documents of their own in all stages, but share the
fate of a near duplicate or a leak; rows without one are never taken for either. `run` writes each stage's result
as Parquet under the shared checkpoint folder and reads it back, so a lost executor costs one stage
at most. The last stage adds how many words the mix takes of each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.language_mix import identify_languages, learn_languages
from strata.llm.line_dedup import dedup_lines
from strata.llm.ngram_join import similar_documents
from strata.llm.source_mix import mix_sources
from strata.llm.templates import find_items
from strata.session import cut


KNOWN_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _set_aside(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a change with other columns under names that it can't mean, then restores them."""
    names = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in KNOWN_COLUMNS}
    changed = change(docs.withColumnsRenamed(names))
    return changed.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language (no letters) and stores the language found."""
    model = learn_languages(docs)
    return _set_aside(docs, lambda d: identify_languages(d, model).where("lang_pred <> 'und'")
                      .withColumn("lang", F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each line that repeats across documents in one document only."""
    return _set_aside(docs, lambda d: dedup_lines(d).withColumn(
        "n_chars", F.length("text").cast("bigint")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    copies = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, in its order, with the words taken of each.

    Adds taken and finish, or mix_taken and mix_finish if the documents have such columns. A document
    taken twice is one row, at the place of its first turn.
    """
    # Rows that are alike in all that matters share a key, and the turns planned for them.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    planned = mix_sources(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    turns = planned.where("taken > 0").groupBy(F.col("doc_id").alias("_key")).agg(
        F.collect_list(F.struct("taken", "finish")).alias("_turns"))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("doc_id"))
    taken = (keyed.join(turns, "_key").withColumn("_nth", nth).where(F.col("_nth") <= F.size("_turns"))
             .withColumn("_turn", F.element_at("_turns", F.col("_nth"))))
    new = ["taken", "finish"]
    names = [f"mix_{n}" if set(new) & set(docs.columns) else n for n in new]
    return taken.orderBy("_turn.finish", "_key").select(
        *docs.columns, *[F.col(f"_turn.{n}").alias(name) for n, name in zip(new, names)])


STAGES = [("language ID", keep_known_languages), ("line dedup", drop_repeated_lines),
          ("n-gram Jaccard join", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks),
          ("mixing sources to target weights", mix_to_weights)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
