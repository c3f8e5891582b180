import random
import re

from strata.llm.personal_data import KINDS, LABELERS, estimate_reliability, find_personal_data

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def strict_spans(text):
    out = []
    for kind, pattern in RULES.items():
        for m in re.finditer(pattern, text or ""):
            n = len(digits := re.sub("[^0-9]", "", m[0]))
            if {"email": True, "phone": 8 <= n <= 15, "card": 16 <= n <= 19 and luhn(digits),
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


# All addresses and numbers in this file are made up for the tests.
CARD = "4000 0012 3456 7899"
ODD = [None, "", "a@b", "a@b.c", "x..y@z.co_m%n@o.de", "a@b.com.@c.org", "a@b@c.com", "@a.b", "a@b..c",
       "1.2.3.4.5.6.7.8", "256.1.1.1 255.255.255.255 001.002.003.004", "9" * 40, CARD, CARD + " 1",
       "7 " + CARD, "-" + CARD.replace(" ", "-") + "-", "+1 (017) 555-7713", "++12345678", "+1 2",
       "+1234567 +12345678. +1234567890123456", "ü" * 50 + " 😀 x@y.zz 😀 10.0.0.1", "a" * 5000,
       "1 " * 5000, "+1" + " " * 5000 + "2", "m@n.op " * 3000, "." * 5000 + "@a.bc"]


def test_strict_spans_match_plain_rules(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("0123456789.@+- ()ab%_", [3] * 10 + [5, 2, 1, 2, 3] + [1] * 6,
                                       k=300)) for _ in range(400)]
    rows = list(enumerate(texts)) + [(None, "q@r.st"), (3, "the same id u@v.wx")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")
                             .selectExpr("*", "1 row", "2 spans")).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.strict]) for r in got),
                  key=key) == sorted(((i, strict_spans(t)) for i, t in rows), key=key)


def test_very_long_runs(spark):
    rows = [(run * 2_000_000 + " a@b.de",) for run in ("a", ".", "1", "1 ", "(", "A", "+1", "@")]
    got = find_personal_data(spark.createDataFrame(rows, "text string").selectExpr("1 doc_id", "*"))
    assert all(r.spans[0].kind == "email" for r in got.collect())


def test_given_documents(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in find_personal_data(documents).collect()}
    assert got == {i: strict_spans(t) for i, t in documents.collect()}


def test_doubtful_candidates_need_support(spark):
    found = ["Write to jane.roe (at) example (dot) org please", "Signed: Dr Margaret Sample, dentist",
             "my mobile phone is 030 5550 1234 in the evening"]
    clean = ["isbn 9780 3064 0615 7123 of the book", "version 300.2.1.4 is out", "part id=4000001234567891x",
             "It rained 200 2000 3000 times", "That Thomas thinks so", "Margaret"]
    plain = ["mail a@b.com now", "call +1 (017) 555-7713 today", f"card {CARD} paid"] * 20
    rows = list(enumerate(found + clean + plain))
    got = {r.doc_id: [rows[r.doc_id][1][s.start:s.end] for s in r.spans] for r in find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(3)] == [["jane.roe (at) example (dot) org"], ["Dr Margaret Sample"],
                                         ["030 5550 1234"]]
    assert all(not got[3 + i] for i in range(len(clean)))


def test_reliable_labelers_decide():
    votes = lambda n, strict=False, **v: {"n": n, "strict": strict} | dict.fromkeys(LABELERS, 0) | v
    agree, alone, against = estimate_reliability([
        votes(300, form=1, cue=1), votes(200, known=1), votes(500, form=-1, cue=-1, known=1)])
    assert agree > 0.95 and against < 0.05 and against < alone < agree


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert len(KINDS) == 5
