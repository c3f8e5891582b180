import re
from collections import defaultdict

import pytest

from strata.llm.source_mix import mix_sources

ROWS = ([(i, "w " * (i % 7 * 5), "abc"[i % 3]) for i in range(300)]
        + [(1000 + i, "some words here", None) for i in range(9)]
        + [(2000, None, "null text"), (2001, "", "b"), (2002, "\t one\x0btwo three ", "Z"),
           (2003, "long " * 50_000, "long")])


def targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Targets by sharing what exceeds a limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: repeats * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def test_sources_reach_their_targets(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    got = mix_sources(frame.selectExpr("*", "1 size", "2 target"), rows_a_part=10).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, source in ROWS:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    assert len(got) == len(ROWS)
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert got == mix_sources(frame.repartition(5), rows_a_part=50).collect()


def test_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, " ", "a"), (1, None, None)], schema))
    assert [(r.size, r.taken) for r in blank.collect()] == [(0, 0), (0, 0)]
