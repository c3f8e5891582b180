import random

import numpy as np
import pytest

from strata.llm import ngram_join
from strata.llm.graph import components
from strata.llm.ngram_join import COUNT_BITS, signatures, similar_documents


def shingles(text, n=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies():
    """Made-up texts with exact copies, copies with a few changed words, and a shared passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(60))
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One two"), (4, "one  TWO\n"), (5, "one two three"),
            (6, "É b c d e f"), (7, "é b c d e f"), (8, "x " * 5000), (9, "X " * 9000)]
    for base in range(12):
        text = [word() for _ in range(rng.choice([5, 9, 14, 30, 80, 250, 900]))]
        for _ in range(rng.choice([2, 5, 40])):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                copy[rng.randrange(len(copy))] = word()
            rows.append((10 + len(rows), " ".join(copy)))
    rows += [(5000 + i, passage + " " + " ".join(word() for _ in range(40))) for i in range(60)]
    return rows


@pytest.mark.parametrize("pairs_up_to, block", [(32, 1500), (2, 7)])
def test_groups_match_all_pairs(spark, pairs_up_to, block):
    rows = near_copies()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 a", "2 node")
    got = similar_documents(frame, pairs_up_to=pairs_up_to, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_given_documents(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    got = similar_documents(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_similar_sets_share_a_signature(share):
    rng = np.random.default_rng(1)
    common = rng.random(1 << COUNT_BITS) < share
    for size in [4, 5, 9, 17, 31, 33, 40, 64, 100, 129, 500, 2000] * 40:
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        drop = rng.integers(0, size // 9 + 1)
        other = base[drop:]
        room = int(1.25 * len(np.intersect1d(base, other)) - size)
        other = np.append(other, rng.integers(0, 2**63, max(0, room), dtype=np.uint64))
        a, b = np.unique(base), np.unique(other)
        both = len(np.intersect1d(a, b))
        if both < 0.8 * (len(a) + len(b) - both) or len(a) == len(b) == both:
            continue
        assert len(np.intersect1d(signatures(a, 0.8, common),
                                  signatures(b, 0.8, common)))


def test_common_shingles_are_signed_last():
    """Dissimilar sets that share most of a common passage have no signature in common."""
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**63, 36, dtype=np.uint64)
    common = np.zeros(1 << COUNT_BITS, bool)
    common[(passage >> np.uint64(64 - COUNT_BITS)).astype(int)] = True
    a, b = (signatures(np.unique(np.append(passage, rng.integers(0, 2**63, 24, dtype=np.uint64))),
                       0.8, common) for _ in range(2))
    assert len(a) and not len(np.intersect1d(a, b))


def test_pairs_grow_with_the_members_of_a_group(spark, monkeypatch):
    """Made-up texts that share a passage but aren't similar enough are not joined pair by pair."""
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(i, passage + "".join(f" own{i}x{j}" for j in range(12))) for i in range(30)]
    pairs, cut = [], ngram_join.cut

    def counted(frame):
        frame = cut(frame)
        if frame.columns == ["large", "a", "b"]:
            pairs.append(frame.where("not large").distinct().count())
        return frame

    monkeypatch.setattr(ngram_join, "cut", counted)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(pairs) == 1 and 0 < pairs[0] < 3 * len(rows)


def test_members_carry_few_of_their_groups(spark, monkeypatch):
    """Made-up texts that meet in many groups are compared without a list of all of them."""
    passage = " ".join(f"w{i}" for i in range(900))
    rows = [(i, passage + "".join(f" own{i}x{j}" for j in range(130))) for i in range(30)]
    most, cut = [], ngram_join.cut

    def seen(frame):
        frame = cut(frame)
        if "groups" in frame.columns:
            most.append(frame.selectExpr("max(size(groups))", "count(distinct a)").first())
        return frame

    monkeypatch.setattr(ngram_join, "cut", seen)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(most) == 1 and most[0][0] <= 8 < most[0][1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    links += [(None, 3), (300, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)),
                                                    [200, 300]]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
