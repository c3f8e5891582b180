import hashlib
import random
from collections import defaultdict

from strata.llm.line_dedup import LineRuns, dedup_lines

SPACE = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, min_chars=20, min_docs=3):
    def key(line):
        bare = line.strip(SPACE).translate(UPPER)
        return bare if len(bare) >= min_chars else None

    docs = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if key(line):
                docs[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(docs[key(x)]) < min_docs
                or max(docs[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def rows_for_test():
    """Made-up lines that repeat across documents in other case and with other white space."""
    rng = random.Random(5)
    lines = [f"this line number {i} repeats in documents" for i in range(12)]
    lines += ["É" * 20, "é" * 20, "short", "", "x" * 20, "x" * 19, "ÀB C " * 6, "ÀB c " * 6]
    rows = []
    for i in range(60):
        some = [rng.choice(lines) for _ in range(rng.randint(0, 9))]
        some = [rng.choice([x, x.upper() if x.isascii() else x, f"\t {x}\r"]) for x in some]
        rows.append((i * 3, "\n".join(some + [f"only document {i} holds this line"])))
    return rows + [(1, None), (2, ""), (4, "\n\n"), (5, "x" * 200_000 + "\n" + lines[0])]


def test_lines_match_a_plain_loop(spark):
    rows = rows_for_test()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 keeper")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in dedup_lines(frame).collect()}
    assert got == expected(rows)
    assert sum(r[1] for r in got.values()) > 50


def test_given_documents(spark, sf01):
    from strata.llm.line_dedup import deduplicated_lines
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet")
            .select("doc_id", "text").collect()]
    want = {k: (n, d, hashlib.sha256(t.encode()).hexdigest())
            for k, (n, d, t) in expected(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in deduplicated_lines(spark, sf01).collect()} == want


def test_runs_are_compacted_by_level(spark):
    runs = LineRuns(fanout=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, 7), (i, i)], "doc_id long, line_key long"))
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert runs.repeated(5).collect() == [(7, 4)]


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert dedup_lines(empty).count() == 0
    line = "a line that every row of this test holds"
    rows = spark.createDataFrame([(None, line), (1, line), (2, line), (2, line)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_dropped) for r in dedup_lines(rows).collect())
    assert got == [(0, 0), (1, 1), (2, 0), (2, 0)]
