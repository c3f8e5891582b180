"""Links documents whose sets of word shingles are similar (Jaccard), by PartEnum signatures.

Sets of similar size (a band: sizes from a power of two to the next) split the domain of shingles
into the same partitions by a hash. Two sets of Jaccard similarity t differ in at most
k = (1 - t) / (1 + t) * (|A| + |B|) shingles. Walk the partitions in order: before the first
partition in which both hold the same shingles, and some, every partition that either of them uses
holds a difference, so there are at most k. Each set therefore signs its first k + 1 used
partitions, and any two similar sets share a signature. Sets of at most SMALL shingles take every
shingle as a partition of its own. Any fixed order will do, so partitions of common shingles come
last: a passage that many documents share is then rarely signed, and they don't all meet.

Candidates are pruned by bitmaps (shingles are dealt into bins by hash; bins whose parity differs
never outnumber the shingles that differ) and then checked on the exact sets. Equal sets are one
node throughout, so copies never meet one by one. Groups with more than `pairs_up_to` members are
first linked through their smallest member, so the pairs to join grow with the members of a group,
not with their square; only members that this leaves in different components are compared further,
within blocks that return just the pairs whose bitmaps allow the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import block_pairs, components
from strata.llm.hashing import chunks, mix, pack, shingle_sets, unpack
from strata.session import cut

SMALL = 32
#: Signatures that one task of the signature exchange is to hold, at 16 bytes each.
ENTRIES_A_BUCKET = 4_000_000
#: Members of groups that are compared in one go, on average.
ROWS_AT_ONCE = 5_000
#: A member carries the numbers of this many of its groups.
GROUPS_A_MEMBER = 8
#: Shingles are counted in this many bins, whatever the size of the table.
COUNT_BITS = 22
#: A bin is common if more than one in so many documents has a shingle in it.
COMMON = 2000


def _parities(shingles: np.ndarray) -> bytes:
    """For two to four times as many bins as shingles, whether each holds an odd number of them."""
    bins = max(256, 1 << (2 * len(shingles)).bit_length())
    place = (shingles >> np.uint64(20)).astype(np.int64) & (bins - 1)
    return np.packbits(np.bincount(place, minlength=bins).astype(np.uint8) & 1).tobytes()


def _fold(parities: bytes, size: int) -> np.ndarray:
    """Parities of fewer bins, `size` bytes of them, as numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint64).reshape(-1, size // 8), 0)


def _differences(a: bytes, b: bytes) -> int:
    """A number of shingles that the sets of two parities differ in at least."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum())


def _set_key(shingles: np.ndarray, doc_id: int | None) -> int:
    """One number for a set; empty sets differ by document."""
    if len(shingles):
        whole = np.sum(mix(shingles + np.uint64(len(shingles))), dtype=np.uint64)
    else:
        whole = np.uint64(hash(("empty", doc_id)) & 0xFFFFFFFFFFFFFFFF)
    return int(mix(np.array([whole], np.uint64)).view(np.int64)[0])


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def signatures(shingles: np.ndarray, similarity: float,
               common: np.ndarray | None = None) -> np.ndarray:
    """Signatures of one set (sorted hashes); sets at least so similar share one.

    common tells for each bin whether its shingles come last; it must be the same for all sets.
    """
    size, c = len(shingles), (1 - similarity) / (1 + similarity)
    k = int(c * size * (1 + 1 / similarity) + 1e-9)
    if not k:
        return shingles[:0]  # only equal sets are so similar
    late = np.zeros(size, bool) if common is None else common[_bins(shingles)]
    out, band = [], int(size).bit_length()
    for b in (band, band + 1) if size / similarity + 1e-9 >= 1 << band else (band,):
        if 1 << b <= 2 * SMALL:
            single = mix(shingles + np.uint64(b))
            out.append(single[np.lexsort((single, late))][:k + 1])
            continue
        top = c * (1 << b) * (1 + 1 / similarity)
        parts = np.uint64(1.1 * top + 1.5 * (1 << b) ** 0.5 + 4)
        part = (mix(shingles ^ np.uint64(b)) >> np.uint64(16)) % parts + parts * late
        order = np.argsort(part, kind="stable")
        part = part[order]
        edge = np.flatnonzero(np.diff(part, prepend=2 * parts))[:k + 2]
        total = np.append(np.uint64(0), np.cumsum(mix(shingles[order])))
        last = np.append(edge[1:], len(part)) if len(edge) <= k + 1 else edge[1:]
        edge = edge[:len(last)]
        out.append(mix(total[last] - total[edge] + part[edge] * np.uint64(977) + np.uint64(b)))
    return np.concatenate(out)


def _describe(words: int):
    """A row for each document, then one for each bin that is common among those of the task."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times, documents = np.zeros(1 << COUNT_BITS, np.int64), 0
        for frame in frames:
            documents += len(frame)
            for ids, texts in chunks(frame["doc_id"], frame["text"]):
                sets = shingle_sets(texts, words)
                yield pd.DataFrame({"doc_id": ids, "n_shingles": [len(s) for s in sets],
                                    "set_key": [_set_key(s, i) for i, s in zip(ids, sets)],
                                    "parities": [_parities(s) for s in sets],
                                    "bin": None, "times": None})
                np.add.at(times, _bins(np.concatenate(sets)), 1)
        bins = np.flatnonzero(times > max(1, documents // (2 * COMMON)))
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "set_key": None, "parities": None,
                            "bin": bins, "times": times[bins]})
    return run


def _common_bins(counted: DataFrame) -> np.ndarray:
    """For each bin, whether it is common among all documents; of fixed size."""
    documents = counted.where("bin is null").count()
    often = (counted.where("bin is not null").groupBy("bin").agg(F.sum("times").alias("times"))
             .where(F.col("times") > max(1, documents // COMMON)).select("bin").toPandas())
    common = np.zeros(1 << COUNT_BITS, bool)
    common[often["bin"].to_numpy(np.int64)] = True
    return common


def _sign(words: int, similarity: float, buckets: int, common):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in frames:
            for ids, texts in chunks(frame["doc_id"], frame["text"]):
                signed, nodes = [], []
                for s in shingle_sets(texts, words):
                    node = _set_key(s, None)
                    if len(s) and node not in seen:
                        seen.add(node)
                        signed.append(signatures(s, similarity, common.value))
                        nodes.append(np.full(len(signed[-1]), node, np.int64))
                if signed:
                    key = np.concatenate(signed)
                    yield pd.DataFrame(pack(key, buckets, key=key, node=np.concatenate(nodes)),
                                       columns=["bucket", "key", "node"])
                if len(seen) > 1_000_000:  # only spares work for copies within a task
                    seen.clear()
    return run


def _meet(pairs_up_to: int):
    """Pairs, and members of large groups (a: a number for the set of members, b: member).

    Groups with the same members are one, whatever signatures they share.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = unpack(frames, key="u8", node="i8")
        order = np.lexsort((held["node"], held["key"]))
        key, node = held["key"][order], held["node"][order]
        new = np.diff(key, prepend=~key[:1]) != 0
        once = new | (np.diff(node, prepend=node[:1]) != 0)
        key, node = key[once], node[once]
        edge = np.append(np.flatnonzero(new[once]), len(key))
        pairs, members = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
        size = np.diff(edge)
        for g in np.unique(size[size > 1]):
            rows = edge[:-1][size == g]
            large = g > pairs_up_to
            i, j = (np.zeros(g - 1, int), np.arange(1, g)) if large else np.triu_indices(g, 1)
            step = max(1, 2_000_000 // len(i))
            for at in range(0, len(rows), step):
                group = node[rows[at:at + step, None] + np.arange(g)]
                name = mix(mix(group.view(np.uint64)).sum(1, dtype=np.uint64)).view(np.int64)
                name, first = np.unique(name, return_index=True)
                group = group[first]
                pairs.append(np.unique(np.stack([group[:, i].ravel(), group[:, j].ravel()], 1),
                                       axis=0))
                if large:
                    members.append(np.stack([np.repeat(name, g), group.ravel()], 1))
        for large, found in ((False, np.unique(np.concatenate(pairs), axis=0)),
                             (True, np.concatenate(members))):
            for at in range(0, len(found), 500_000):
                some = found[at:at + 500_000]
                yield pd.DataFrame({"large": large, "a": some[:, 0], "b": some[:, 1]})
    return run


def _close(similarity: float):
    """Keeps pairs whose sizes and parities allow the similarity."""
    c = (1 - similarity) / (1 + similarity)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            most = c * (f["n_a"] + f["n_b"]) + 1e-6
            able = (f["n_a"] - f["n_b"]).abs() <= most
            f, most = f[able], most[able]
            ok = [_differences(a, b) <= m for a, b, m in zip(f["h_a"], f["h_b"], most)]
            yield f.loc[np.array(ok, bool), ["a", "b"]]
    return run


def _compare_blocks(similarity: float):
    """Pairs within blocks of groups, from different components, that may be similar.

    Members carry the smallest numbers of their groups. A pair that has some of them in common is
    only returned from the smallest such group; other pairs, which share few of their groups, are
    returned from each.
    """
    c = (1 - similarity) / (1 + similarity)

    def run(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values(["a", "part_a", "part_b"])
        block = f[["a", "part_a", "part_b"]].to_numpy(np.int64)
        part, n, root, node = (f[x].to_numpy() for x in ("part", "n_shingles", "root", "b"))
        parities, groups = f["parities"].to_numpy(), [frozenset(g) for g in f["groups"]]
        start = np.flatnonzero(np.append(True, (block[1:] != block[:-1]).any(1)))
        out = []
        for lo, hi in zip(start, np.append(start[1:], len(f))):
            group, part_a, part_b = block[lo]
            left, right = (lo + np.flatnonzero(part[lo:hi] == p) for p in (part_a, part_b))
            if not len(left) or not len(right):
                continue
            size = min(map(len, parities[lo:hi]))
            table = np.stack([_fold(h, size) for h in parities[right]])
            for i in left:
                most = c * (n[right] + n[i]) + 1e-6
                able = (root[right] != root[i]) & (np.abs(n[right] - n[i]) <= most)
                if part_a == part_b:
                    able &= node[right] > node[i]
                at = np.flatnonzero(able)
                apart = np.bitwise_count(table[at] ^ _fold(parities[i], size)).sum(1)
                at = at[apart <= most[at]]
                out += [(min(node[i], node[j]), max(node[i], node[j]))
                        for j, m in zip(right[at], most[at])
                        if min(groups[i] & groups[j], default=group) == group
                        and _differences(parities[i], parities[j]) <= m]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    return run


def _exact(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for keys, texts in chunks(frame["set_key"], frame["text"]):
                yield pd.DataFrame({"set_key": keys,
                                    "shingles": [s.tobytes() for s in shingle_sets(texts, words)]})
    return run


def _similar(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            keep = []
            for a, b in zip(f["s_a"], f["s_b"]):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield f.loc[np.array(keep, bool), ["a", "b"]]
    return run


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80,
                      pairs_up_to: int = 2, block: int = 1500) -> DataFrame:
    """Per document (doc_id, text): n_shingles, set_key and component_id.

    set_key is equal for documents with equal shingle sets. component_id is the smallest doc_id
    reachable over links between documents whose sets have at least `percent` per cent of their
    union in common. Null, empty and blank texts have no shingles and link with nothing; rows
    with a null doc_id come back with a null component unless a linked row lends one. Other
    columns are not read.
    """
    spark, similarity = documents.sparkSession, percent / 100
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counted = cut(documents.mapInPandas(
        _describe(words), "doc_id bigint, n_shingles bigint, set_key bigint, parities binary, "
        "bin int, times bigint"))
    common = spark.sparkContext.broadcast(_common_bins(counted))
    described = counted.where("bin is null").drop("bin", "times")
    nodes = cut(described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
        F.max("parities").alias("parities")))
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                  int(total * 0.4 / ENTRIES_A_BUCKET) + 1)
    met = cut(documents.mapInPandas(_sign(words, similarity, buckets, common),
                                    "bucket int, key binary, node binary")
              .repartitionById(buckets, F.col("bucket")).select("key", "node")
              .mapInPandas(_meet(pairs_up_to), "large boolean, a bigint, b bigint"))

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs whose exact sets are similar enough."""
        for end in ("a", "b"):
            pairs = pairs.join(nodes.select(
                F.col("set_key").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                F.col("parities").alias(f"h_{end}")), end)
        close = cut(pairs.select("a", "b", "n_a", "n_b", "h_a", "h_b")
                    .mapInPandas(_close(similarity), "a bigint, b bigint"))
        ends = close.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = nodes.join(ends, "set_key", "left_semi").select("doc_id", "set_key")
        sets = cut(documents.join(wanted, "doc_id").select("set_key", "text").mapInPandas(
            _exact(words), "set_key bigint, shingles binary").dropDuplicates(["set_key"]))
        for end in ("a", "b"):
            close = close.join(sets.select(F.col("set_key").alias(end),
                                           F.col("shingles").alias(f"s_{end}")), end)
        return cut(close.select("a", "b", "s_a", "s_b")
                   .mapInPandas(_similar(percent), "a bigint, b bigint"))

    links = checked(met.where("not large").select("a", "b").distinct())
    linked = components(links)
    members = met.where("large").select("a", "b").distinct()
    if not members.isEmpty():
        placed = cut(members.join(linked.withColumnRenamed("node", "b"), "b", "left")
                     .withColumn("root", F.coalesce("root", "b")))
        split = (placed.groupBy("a").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
                 .where("lo <> hi").select("a"))
        open_ = cut(placed.join(split, "a"))
        # All groups of each member would take room in proportion to the square of their number.
        groups = open_.groupBy("b").agg(F.slice(F.sort_array(F.collect_set("a")), 1,
                                                GROUPS_A_MEMBER).alias("groups"))
        about = groups.join(nodes.select(F.col("set_key").alias("b"), "n_shingles", "parities"),
                            "b")
        open_ = cut(open_.join(about, "b"))
        blocks = block_pairs(open_, ["a"], "b", block)
        tasks = (int(spark.conf.get("spark.sql.shuffle.partitions"))
                 + blocks.count() // ROWS_AT_ONCE)
        more = (blocks.withColumn("task", F.pmod(F.xxhash64("a", "part_a", "part_b"), F.lit(tasks)))
                .groupBy("task").applyInPandas(_compare_blocks(similarity), "a bigint, b bigint"))
        links = links.unionByName(checked(more.distinct()))
        linked = components(links)
    reached = (nodes.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("root", F.coalesce("root", "set_key")))
    reached = cut(reached.select("set_key", "root", "doc_id"))
    smallest = reached.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    label = cut(reached.join(smallest, "root").select("set_key", "component_id"))
    return described.join(label, "set_key", "left").select(
        "doc_id", "n_shingles", "set_key", F.coalesce("component_id", "doc_id")
        .alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of near duplicates it belongs to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_documents(documents).select("doc_id", "n_shingles", "component_id", "set_key")
