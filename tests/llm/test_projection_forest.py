import numpy as np
import pytest

from strata.llm.projection_forest import near_duplicate_embeddings, near_duplicate_vectors


def brute_force(rows, cosine=0.98):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    usable = [(i, np.array(v, float), lab) for i, v, lab in rows if v and lab is not None
              and None not in v and np.isfinite(v).all() and np.any(v)]

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for lab in {(u[2], len(u[1])) for u in usable}:
        some = sorted((u for u in usable if (u[2], len(u[1])) == lab), key=lambda u: u[0])
        x = np.stack([u[1] / np.linalg.norm(u[1]) for u in some])
        for i, j in zip(*np.nonzero(np.triu(x @ x.T >= cosine, 1))):
            a, b = some[i][0], some[j][0]
            links[a] += 1
            links[b] += 1
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {i: (links[i], find(i)) for i in root}


@pytest.mark.parametrize("leaf", [2000, 60])
def test_links_match_all_pairs(spark, leaf):
    rng = np.random.default_rng(2)
    rows = []
    for base in range(40):
        x = rng.standard_normal(16)
        for k in range(rng.integers(1, 25)):
            v = x + rng.standard_normal(16) * 0.09
            rows.append((len(rows), (v * rng.uniform(0.1, 9)).tolist(), int(base % 3)))
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(300)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [1.0, None] * 8, 1), (2003, [], 1),
             (2004, [float("nan")] * 16, 1), (2005, [float("inf")] * 16, 1), (2006, [1.0, 2.0], 1),
             (2007, [2.0, 4.0], 1), (2008, rows[0][1], None), (2009, rows[0][1], 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_duplicate_vectors(frame.selectExpr("*", "1 node", "2 leaf"), leaf=leaf, trees=6)
    got = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    missed = sum(want[i][0] - got[i][0] for i in want)
    assert missed <= (0 if leaf == 2000 else 0.02 * sum(w[0] for w in want.values()))


def test_default_settings_find_links_among_many_vectors(spark):
    """Random vectors in groups of near copies, many of them close to the threshold."""
    rng = np.random.default_rng(5)
    x = np.repeat(rng.standard_normal((6000, 64)), 4, axis=0)
    x += rng.standard_normal(x.shape) * rng.uniform(0.02, 0.15, (len(x), 1))
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())],
                                  "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.concatenate([(unit[a:a + 1000] @ unit.T >= 0.98).sum(1) - 1
                           for a in range(0, len(x), 1000)])
    got = np.zeros(len(x), int)
    for r in near_duplicate_vectors(frame).collect():
        got[r.vec_id] = r.n_links
    assert want.sum() > 10_000 and (got <= want).all()
    assert got.sum() >= 0.99 * want.sum(), (got.sum(), want.sum())


def test_given_embeddings(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    got = near_duplicate_embeddings(spark, sf01).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).count() == 0
