"""Links near-duplicate embeddings through a forest of random-projection trees.

A tree halves the vectors again and again by their projection on random directions; vectors close
to a threshold go to both sides (spill), so that near neighbours rarely part, and several trees
make up for the rest. Vectors are compared within leaves only, exactly, in double precision. Equal
vectors are compared as one. Leaves that are still large are compared in blocks, all pairs of them.

The trees' directions and thresholds are fitted on a sample of at most `sample` vectors; every
vector is then placed in every tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import block_pairs, components
from strata.session import cut


def _usable(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as float64 bytes of length 1; null where they link with nothing."""
    for frame in frames:
        out = []
        for v in frame["embedding"]:
            x = None if v is None else np.array([np.nan if c is None else c for c in v], float)
            if x is not None and len(x) and np.isfinite(x).all() and x.any():
                x = x / np.abs(x).max()
                out.append((x / np.linalg.norm(x)).tobytes())
            else:
                out.append(None)
        yield frame.assign(vector=out)[["vec_id", "label", "vector"]]


class Forest:
    """Random-projection trees of equal depth: for each inner node a direction and a threshold."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int):
        rng = np.random.default_rng(seed)
        self.depth, self.spill, self.trees = depth, spill, []
        for _ in range(trees):
            directions = rng.standard_normal((2**depth, sample.shape[1]))
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)
            thresholds, groups = np.zeros(2**depth), {1: np.arange(len(sample))}
            for node in range(1, 2**depth):
                rows = groups.pop(node)
                height = sample[rows] @ directions[node]
                thresholds[node] = np.median(height) if len(rows) else 0.0
                left = height <= thresholds[node]
                groups[2 * node], groups[2 * node + 1] = rows[left], rows[~left]
            self.trees.append((directions, thresholds))

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they lie in, numbered across trees."""
        rows, leaves = [], []
        for t, (directions, thresholds) in enumerate(self.trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                height = np.einsum("ij,ij->i", vectors[row], directions[node]) - thresholds[node]
                left, right = height <= self.spill, height > -self.spill
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (t << (self.depth + 1)))
        return np.concatenate(rows), np.concatenate(leaves)


def _place(forest):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["vector"].str.len()
            for size in sizes.unique():
                some = frame[sizes == size].reset_index(drop=True)
                vectors = np.frombuffer(b"".join(some["vector"]), float).reshape(len(some), -1)
                trees = forest.value.get(vectors.shape[1])
                row, leaf = trees.places(vectors) if trees else (np.arange(len(some)),
                                                                 np.zeros(len(some), np.int64))
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                places = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
                out = some.iloc[row].assign(leaf=leaf, places=[places[r] for r in row])
                yield out[["node", "label", "copies", "vector", "leaf", "places"]]
    return run


def _compare(cosine: float):
    """Within a block: per vector its links first seen here, and the smallest vector it reaches."""
    def run(f: pd.DataFrame) -> pd.DataFrame:
        part, a, b = f["part"].to_numpy(), f["part_a"].iloc[0], f["part_b"].iloc[0]
        leaf, node, copies = f["leaf"].iloc[0], f["node"].to_numpy(), f["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(f["vector"]), float).reshape(len(f), -1)
        width = max(map(len, f["places"]))
        earlier = np.full((len(f), width), -1, np.int64)
        for i, p in enumerate(f["places"]):
            p = p[p < leaf]
            earlier[i, :len(p)] = p
        links, root = np.zeros(len(f), np.int64), node.copy()
        near = []
        for at in range(0, len(f), 500):
            i, j = np.nonzero(vectors[at:at + 500] @ vectors.T >= cosine)
            i += at
            ok = (i != j) & ((part[i] != part[j]) if a != b else True)
            i, j = i[ok], j[ok]
            near.append((i, j))
            for s in range(0, len(i), 200_000):
                p, q = i[s:s + 200_000], j[s:s + 200_000]
                seen = np.zeros(len(p), bool)
                for k in range(width):
                    mine = earlier[p, k]
                    seen |= (mine >= 0) & (earlier[q] == mine[:, None]).any(1)
                np.add.at(links, p[~seen], copies[q[~seen]])
        i, j = (np.concatenate(x) for x in zip(*near))
        while len(i):
            before = root.copy()
            np.minimum.at(root, i, root[j])
            if (before == root).all():
                break
        return pd.DataFrame({"node": node, "n_links": links, "root": root})
    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, trees: int = 4,
                           leaf: int = 2000, sample: int = 20_000, seed: int = 11) -> DataFrame:
    """Per vector (vec_id, embedding, label): vec_id, n_links and component_id.

    Vectors link if their labels are equal and not null and their cosine is at least `cosine`.
    n_links counts the linked vectors, copies included; component_id is the smallest vec_id
    reachable. Vectors that are null, empty, zero, or hold null or non-finite components link with
    nothing, nor do vectors of different length. Rows that repeat a vec_id count each. Other
    columns are not read.
    """
    spark = embeddings.sparkSession
    rows = cut(embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"),
                                 "embedding")
               .mapInPandas(_usable, "vec_id bigint, label string, vector binary")
               .withColumn("vector_key", F.when(F.col("label").isNotNull() & F.col("vector")
                                                .isNotNull(), F.xxhash64("label", "vector"))))
    nodes = cut(rows.where("vector_key is not null").groupBy("vector_key", "label", "vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .where("node is not null"))
    some = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    depth = max(0, math.ceil(math.log2(max(1, nodes.count()) / leaf)))
    depth = min(depth, int(math.log2(max(1, len(some) / 16))))
    forests = {}
    for size in some.str.len().unique():
        vectors = np.frombuffer(b"".join(some[some.str.len() == size]), float).reshape(
            -1, size // 8)
        spill = 0.5 * math.sqrt(2 * (1 - cosine) / vectors.shape[1])
        forests[size // 8] = Forest(vectors, trees if depth else 1, depth, spill, seed)
    placed = cut(nodes.mapInPandas(
        _place(spark.sparkContext.broadcast(forests)),
        "node bigint, label string, copies bigint, vector binary, leaf bigint, "
        "places array<bigint>").withColumn("size", F.octet_length("vector")))
    group = ["label", "size", "leaf"]
    found = cut(block_pairs(placed, group, "node", leaf).groupBy(*group, "part_a", "part_b")
                .applyInPandas(_compare(cosine), "node bigint, n_links bigint, root bigint"))
    linked = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = linked.join(linked.groupBy("root").agg(F.min("node").alias("component_id")), "root")
    out = cut(nodes.select("vector_key", "node", "copies").join(counts, "node")
              .join(labels.select("node", "component_id"), "node", "left")
              .select("vector_key", (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "node").alias("component_id")))
    alone = rows.where("vector_key is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("vector_key is not null").join(out, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")).unionByName(alone))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and component; one vector of each component is marked as kept."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
