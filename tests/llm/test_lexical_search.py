import math
import re
from collections import Counter, defaultdict

import pytest

from strata.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(documents, queries, top=10):
    """Scores every document for every query."""
    held = [(i, Counter(terms(t))) for i, t in documents]
    n_docs = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    texts = defaultdict(set)
    for item, text in queries:
        texts[item].add(text or "")
    out = []
    for item, some in texts.items():
        asked, scores = Counter(t for text in some for t in terms(text)), []
        for doc_id, has in held:
            m = 100 - 75 + 75 * has.total() * n_docs // max(1, total)
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * has[t] // (1000 * has[t] + 8 * m))
                        for t, k in asked.items() if t in has)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("slots, batch", [(1024, 8_000_000), (3, 4000)])
def test_matches_every_score(spark, sf001, slots, batch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    rows += [(10**6, None), (10**6 + 1, ""), (None, "the and of"), (2**60 + 1, "Ünïcode a-b_c 7"),
             (10**6 + 2, "... --"), (5, "the same id"), (10**6 + 3, "tie one"), (10**6 + 4, "TIE one"),
             (10**6 + 5, "long text " * 30_000)]
    asked = [tuple(r) for r in items.select("item_id", "text").collect()]
    asked += [(900, "tie tie ÜNÏCODE"), (900, "tie tie ÜNÏCODE"), (901, None), (902, "?!"),
              (903, "Ünïcode 7 b"), (904, "long"), (904, "one")]
    got = rank_documents(spark.createDataFrame(rows, "doc_id long, text string")
                         .selectExpr("*", "1 rank", "2 score"),
                         spark.createDataFrame(asked, "item_id long, text string"),
                         slots=slots, batch_bytes=batch)
    assert sorted(map(tuple, got.collect()), key=str) == every_score(rows, asked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
