from strata.llm.language_mix import document_languages, identify_languages, learn_languages

#: Made-up phrases in four languages.
PHRASES = {"en": "the water was thrown through those open windows while everything stood there",
           "de": "zwischen schweren Büchern lag ein grüner Schlüssel und niemand wusste warum",
           "fr": "les oiseaux étaient partis très loin quand nous sommes arrivés près du château",
           "es": "mañana los niños querrán volver a la montaña porque hace mucho calor aquí"}


def test_held_out_accuracy(spark, sf01):
    true = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in document_languages(spark, sf01).collect() if r.held_out]
    right = sum(r.lang_pred == true[r.doc_id] for r in rows)
    assert len(rows) > 200 and right / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures_and_odd_texts(spark):
    known = [(i, lang, PHRASES[lang]) for i, lang in enumerate(PHRASES)] * 5
    known += [(9, None, "text of no known language"), (10, "en", None)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, lang string, text string"))
    assert model.languages == ["de", "en", "es", "fr"]
    texts = [" ".join([PHRASES["en"]] * 3 + [PHRASES["de"]]), PHRASES["fr"].upper(), None, "",
             "12 345 !!", (PHRASES["es"] + "\n") * 20_000, "漢字", "x", "½ ² ¾",
             " ".join(PHRASES.values())]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "", None)],
                                  "doc_id long, text string, score string")
    got = identify_languages(frame, model).collect()
    assert len(got) == len(texts) + 1
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 8)] == [
        "en", "fr", "und", "und", "und", "es", "und"]
    assert 0.6 < by_id[0].score < 0.9 and set(by_id[0].languages) == {"en", "de"}
    assert by_id[7].lang_pred in model.languages
    assert set(by_id[9].languages) == set(PHRASES) and by_id[9].score < 0.4


def test_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = learn_languages(empty)
    assert identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert identify_languages(one, model).first().lang_pred == "und"
