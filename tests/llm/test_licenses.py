import re

from strata.llm.licenses import TEMPLATES, find_licenses, license_notices

GPL = TEMPLATES["GPL-3.0"][1]


def test_changed_notices_and_their_spans(spark):
    changed = GPL.replace("published", "printed").replace("Free Software", "Free and Open Software")
    texts = {1: "é text. " + GPL.upper() + "! More", 2: "Begin\n// " + changed.replace(" ", "\n//"),
             3: "The license of this text is not said, it may be under the terms of a contract",
             4: None, 5: "", 6: "word " * 100_000 + TEMPLATES["MIT"][0] + " " + TEMPLATES["BSD"][0],
             7: "Licensed under CC BY-NC 4.0.", 8: "Licensed under CC BY 4.0"}
    frame = spark.createDataFrame([*texts.items(), (None, GPL)], "doc_id long, text string")
    got = find_licenses(frame.selectExpr("*", "1 license")).collect()
    assert sorted(((r.doc_id or 0), r.license) for r in got) == [
        (0, "GPL-3.0"), (1, "GPL-3.0"), (2, "GPL-3.0"), (6, "BSD"), (6, "MIT"), (7, "CC-BY-NC-4.0"),
        (8, "CC-BY-4.0")]
    by_id = {r.doc_id: r for r in got}
    assert texts[1][by_id[1].first:by_id[1].last] == GPL.upper()
    assert by_id[1].share == 1 and 0.8 <= by_id[2].share < 1
    assert texts[2][by_id[2].first:by_id[2].last].startswith("under")
    assert find_licenses(frame.limit(0)).count() == 0


def test_lines_of_given_documents(spark, sf01):
    """Documents with a line that names a license, and no others, are found."""
    line = re.compile(r"licensed under|released under|public license", re.I)
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id for d in documents if line.search(d.text or "")}
    assert want and {r.doc_id for r in license_notices(spark, sf01).collect()} == want
