"""Ranks documents for queries by their words, with sketches that bound each document's score.

A word found in a document has an impact: the more often it occurs there and the fewer documents
have it, the higher. A document's sketch has a fixed number of slots; each word of the queries is
dealt to a slot by hash, and a slot holds the largest impact of its words. For a whole batch of
queries, the slots of a query's words add up to bounds that no document's score exceeds. Scores are
then worked out exactly in order of falling bounds, until the bounds fall below the worst of the
best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.hashing import chunks, spans, sums
from strata.session import cut

#: Bytes of a term: digits, letters and everything beyond ASCII.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Length in which a document counts: this share is fixed, the rest follows its number of terms.
FIXED_LENGTH, LENGTH_WEIGHT = 25, 75


def read_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, A-Z lower-cased, and where each text begins."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    change = np.flatnonzero(np.diff(IN_TERM[data], prepend=False))
    start, end = change[::2], change[1::2]
    edge = np.cumsum([0] + [len(t) + 1 for t in texts])
    return spans(sums(data), start, end), np.searchsorted(start, edge)


class Queries:
    """A batch of queries: their distinct terms in order, and how often each query has which."""

    def __init__(self, texts: list[str], slots: int):
        terms, edge = read_terms([t.encode("utf-8", "surrogatepass") for t in texts])
        self.terms, number = np.unique(terms, return_inverse=True)
        self.slot = (self.terms % np.uint64(slots)).astype(np.int64)
        self.slots = slots
        #: For each query its terms (numbers), and how often it has them.
        self.held = [np.unique(number[a:b], return_counts=True) for a, b in zip(edge, edge[1:])]
        #: For each query the slots of its terms, and how many terms, with repeats, fall in each.
        self.asked = []
        for term, times in self.held:
            slot, at = np.unique(self.slot[term], return_inverse=True)
            self.asked.append((slot, np.bincount(at, times, len(slot))))


def _find_terms(queries):
    """Per document its number of terms, and which terms of the queries it has how often."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = queries.value.terms
        for frame in frames:
            for ids, texts in chunks(frame["doc_id"], frame["text"]):
                terms, edge = read_terms(texts)
                at = np.minimum(np.searchsorted(wanted, terms), max(0, len(wanted) - 1))
                doc = np.repeat(np.arange(len(texts)), np.diff(edge))
                known = wanted[at] == terms if len(wanted) else np.zeros(len(terms), bool)
                key, times = np.unique(doc[known] * len(wanted) + at[known], return_counts=True)
                doc, term = np.divmod(key, max(1, len(wanted)))
                cuts = np.searchsorted(doc, np.arange(1, len(texts)))
                yield pd.DataFrame({
                    "doc_id": ids, "n": np.diff(edge),
                    "terms": [t.tobytes() for t in np.split(term.astype(np.int32), cuts)],
                    "times": [t.tobytes() for t in np.split(times.astype(np.int32), cuts)]})
    return run


def _count_documents(terms: int):
    """How many documents of a task have each term."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(terms, np.int64)
        for frame in frames:
            n += np.bincount(np.frombuffer(b"".join(frame["terms"]), np.int32), minlength=terms)
        yield pd.DataFrame({"term": np.flatnonzero(n), "df": n[n > 0]})
    return run


class Best:
    """The best documents so far of one query, by score and then by doc_id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document that scores less can't be among the best any more."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.top]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _rank(queries, weights, documents: int, terms: int, top: int, block: int = 2000):
    """The best documents of a task for each query."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, weight = queries.value, weights.value
        width = len(asked.terms)
        best = [Best(top) for _ in asked.held]
        for frame in frames:
            for at in range(0, len(frame), block):
                some = frame.iloc[at:at + block]
                ids, size = some["doc_id"].to_numpy(np.int64), some["n"].to_numpy(np.int64)
                m = FIXED_LENGTH + LENGTH_WEIGHT * size * documents // terms
                term = np.frombuffer(b"".join(some["terms"]), np.int32).astype(np.int64)
                tf = np.frombuffer(b"".join(some["times"]), np.int32).astype(np.int64)
                doc = np.repeat(np.arange(len(some)), [len(t) // 4 for t in some["terms"]])
                impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                sketch = np.zeros((asked.slots, len(some)), np.int64)
                np.maximum.at(sketch, (asked.slot[term], doc), impact)
                # One entry beyond the last, which no document asks for.
                key, impact = np.append(doc * width + term, -1), np.append(impact, 0)
                for q, (slot, times) in enumerate(asked.asked):
                    bound = times.astype(np.int64) @ sketch[slot]
                    able = np.flatnonzero(bound >= best[q].least())
                    able = able[np.argsort(-bound[able], kind="stable")]
                    step = 2 * top
                    while len(able) and bound[able[0]] >= best[q].least():
                        now, able, step = able[:step], able[step:], 2 * step
                        held, often = asked.held[q]
                        wanted = now[:, None] * width + held
                        place = np.searchsorted(key[:-1], wanted)
                        found = np.where(key[place] == wanted, impact[place], 0)
                        best[q].add(found @ often, ids[now])
        for q, b in enumerate(best):
            if len(b.ids):
                yield pd.DataFrame({"query": q, "doc_id": b.ids, "score": b.scores})
    return run


def _top_rows(rows: DataFrame, top: int, *within: str) -> DataFrame:
    """The best rows of each group, numbered by rank."""
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 10, slots: int = 1024,
                   batch_bytes: int = 8_000_000) -> DataFrame:
    """The `top` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id
    and score, by falling score and then by doc_id.

    Only scores above 0 count, so a query may have fewer documents, and one without terms has none.
    Null texts have no terms. Rows that repeat a doc_id are ranked each for itself; rows without
    one count in the statistics but are never returned. Queries with equal item_id and text count
    once; other texts of an item_id belong to the same query. Other columns are not read. Queries
    are sent to the tasks in batches of about `batch_bytes`; each batch reads the documents once.
    """
    spark = documents.sparkSession
    # As text, ids pass through pandas with nulls and every digit.
    documents = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    named = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n")
                                           .alias("text"))
    out, batch, held = None, [], 0
    for row in named.orderBy("item_id").toLocalIterator():
        batch.append(row)
        held += len(row["text"]) + 100
        if held >= batch_bytes:
            ranked = _rank_batch(spark, documents, batch, queries, top, slots)
            out, batch, held = ranked if out is None else out.unionByName(ranked), [], 0
    if batch or out is None:
        ranked = _rank_batch(spark, documents, batch, queries, top, slots)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def _rank_batch(spark: SparkSession, documents: DataFrame, batch: list, queries: DataFrame,
                top: int, slots: int) -> DataFrame:
    asked = Queries([row["text"] for row in batch], slots)
    shared = spark.sparkContext.broadcast(asked)
    found = cut(documents.mapInPandas(
        _find_terms(shared), "doc_id string, n bigint, terms binary, times binary"))
    n, total = found.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(asked.terms), np.int64)
    for term, df in found.select("terms").mapInPandas(
            _count_documents(len(weight)), "term bigint, df bigint").groupBy("term").agg(
            F.sum("df")).collect():
        weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    named = found.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    ranked = named.mapInPandas(
        _rank(shared, spark.sparkContext.broadcast(weight), n, max(1, total), top),
        "query int, doc_id bigint, score bigint")
    # Tasks are first ranked in groups, so that no query meets all of them in one place.
    ranked = _top_rows(ranked.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(64))),
                       top, "query", "_group").drop("_group", "rank")
    id_type = queries.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(q, row["item_id"]) for q, row in enumerate(batch)],
                                  f"query int, item_id {id_type}")
    return _top_rows(ranked, top, "query").join(names, "query").select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
