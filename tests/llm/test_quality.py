from strata.llm.quality import describe, document_quality, learn_quality, score_quality


def test_held_out_ranking(spark, sf01):
    labels = dict(spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality").collect())
    rows = document_quality(spark, sf01).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows)
    some = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q in some if q == k] for k in (1, 0))
    assert good and bad
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > 0.97
    assert sum((s >= 0.5) == q for s, q in some) / len(some) > 0.95


def test_odd_texts_and_labels(spark):
    rows = [(i, f"A plain sentence about thing {i}. It ends well.") for i in range(30)]
    rows += [(100 + i, "BUY $$$ NOW!!! " * (i + 1)) for i in range(30)]
    rows += [(200, None), (201, ""), (202, "a" * 1_000_000), (203, "\n\n\n"), (None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 quality")
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)]
    labels += [(200, None), (201, 5), (None, 1), (999, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    described = describe(documents)
    got = {r.doc_id: r for r in score_quality(described, learn_quality(described, labels)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == 1 and got[100 + i].predicted == 0 for i in range(30))
    alone = learn_quality(described, labels.where("quality = 1"))
    assert {r.predicted for r in score_quality(described, alone).collect()} == {1}
    assert score_quality(described.limit(0), alone).count() == 0
