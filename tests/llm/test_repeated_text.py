import hashlib
import random

from strata.llm.repeated_text import remove_repeats, without_repeated_text


def plain(rows, length=50):
    """What is left by looking up every string of each text."""
    first, out = {}, {}
    rows = sorted((i, (t or "").encode()) for i, t in rows)
    for i, data in rows:
        for s in range(len(data) - length + 1):
            first.setdefault(data[s:s + length], i)
    for i, data in rows:
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < i:
                gone[s:s + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts():
    """Random texts that copy passages of one another, with repeats of few letters."""
    rng = random.Random(4)
    texts = []
    for _ in range(150):
        text = "".join(rng.choice("abé \n") for _ in range(rng.choice([0, 10, 60, 400])))
        for _ in range(rng.randint(0, 4)):
            if texts:
                other = rng.choice(texts)
                a = rng.randint(0, len(other))
                text += other[a:a + rng.choice([30, 49, 50, 51, 80, 300])]
        texts.append(text)
    texts += [texts[-1]] * 30 + ["x" * 49, "x" * 50, "x" * 51, "x" * 5000, "ab" * 900, "ab" * 24]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(900, None), (901, ""), (-5, texts[3])]


def test_every_string_is_judged(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = plain(rows)
    for sizes in ({}, {"part_bytes": 2000, "bucket_bytes": 3000}):
        got = remove_repeats(frame.selectExpr("*", "1 part", "2 open"), **sizes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_common_passage_between_different_neighbours(spark):
    """Every text is one string of 50 bytes that no other text has."""
    frame = spark.range(400_000).selectExpr(
        "id doc_id", "concat(lpad(id, 15, '0'), ' all rights reserved by the publisher') text")
    frame = frame.selectExpr("doc_id", "substr(text, 1, 50) text")
    assert remove_repeats(frame).where("n_removed > 0").count() == 0


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    want = {i: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for i, w in plain(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in without_repeated_text(spark, sf001).collect()} == want


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(frame).count() == 0
    assert remove_repeats(spark.createDataFrame([(None, "x" * 99)], frame.schema)).count() == 0
