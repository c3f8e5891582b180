import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    mixed = corpus_pipeline.run(spark, sf001)
    assert set(columns) < set(mixed.columns)
    assert 0.5 * kept < mixed.count() <= kept
    assert mixed.select("doc_id").distinct().count() == mixed.count()


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_each_stage_removes_just_what_it_should(spark, sf001):
    """Made-up documents with columns that stages use themselves, and ids missing or repeated."""
    real = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' and n_chars > 900")
    # Backwards, so that they hold no passages of others.
    texts = [" ".join(r.text.split()[::-1]) for r in real.orderBy("n_chars", "doc_id").limit(12).collect()]
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("item_id = 0").first().text
    line = "a line that three documents have in common"
    rows = [(1, texts[0]), (2, texts[0] + " more"), (3, None), (4, "123 !!"), (5, texts[1]),
            (6, f"{texts[2]}\n{line}"), (7, f"{texts[3]}\n{line}"), (8, f"{texts[4]}\n{line}"),
            (9, f"{texts[5]} {' '.join(item.split())} {texts[6]}"), (None, texts[7]), (10, texts[8]),
            (10, texts[9])]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), n, n if n % 2 else None, f"f{n}", [n])
         for n, (i, t) in enumerate(rows)],
        "doc_id long, text string, lang string, source string, n_chars long, score int, "
        "n_lines long, taken string, finish array<int>").cache()
    before = {r.score: r for r in docs.collect()}
    gone = [{2, 3}, set(), {1}, {8}, set()]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, gone):
        # The mix takes all documents: with one source, it wants each one and a half times.
        docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), docs.schema if
                                     name != corpus_pipeline.STAGES[-1][0] else None)
        after = {r.score: r for r in docs.collect()}
        assert before.keys() - after.keys() == expected and len(after) == docs.count(), name
        for n, r in after.items():
            assert (r.doc_id, r.n_lines, r.taken, r.finish) == (
                rows[n][0], n if n % 2 else None, f"f{n}", [n]), name
            text = rows[n][1]
            assert r.text == (text.split("\n")[0] if n in (5, 6) and name != "language ID" else text)
        before = after
    assert all(r.mix_taken > 0 for r in before.values())
