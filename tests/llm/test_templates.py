from strata.llm.templates import benchmark_leaks, find_items

#: Made-up questions and documents.
ITEMS = [(1, "Yesterday Anna bought 5 apples for 3 euros and gave 2 of the 5 apples to Ben"),
         (2, "How far does a train go in 4 hours at 80 km per hour without any stop"),
         (3, "Too short"), (4, None), (5, "")]
DOCUMENTS = [
    (10, "Noise first. Yesterday Anna bought 5 apples for 3 euros and gave 2 of the 5 apples to Ben"),
    (11, "yesterday Carl bought 9 apples for 3 euros and gave 2 of the 9 apples to Dora. More."),
    (12, "Yesterday Carl bought 9 apples for 3 euros and gave 2 of the 7 apples to Carl"),
    (13, "x " * 100_000 + "how far does a train go in 6 days at 90 miles per hour without any stop"),
    (14, "A train went far, and Anna bought apples."), (15, None), (16, ""), (17, "Too short"),
    (18, "Tomorrow Anna sells 5 pears for 3 euros and gets 2 of the 5 pears from Ben"),
    (None, "How far does a train go in 4 hours at 80 km per hour without any stop")]


def test_changed_values_must_be_consistent(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string").selectExpr(
        "*", "1 item_id", "2 window")
    items = spark.createDataFrame(ITEMS + ITEMS[:2], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_items(documents, items).collect()}
    assert got == {(10, 1): False, (11, 1): True, (13, 2): True, (None, 2): False}


def test_contradicting_values_cost_only_their_windows(spark):
    """Made-up copies in which one of two equal numbers changed, or two numbers became equal."""
    items = spark.createDataFrame(
        [(1, "A farmer has 5 cows and 3 goats and sells 5 of them at the market"),
         (2, "Who painted the ceiling?"), (3, "Is 7 prime?")], "item_id long, text string")
    documents = spark.createDataFrame(
        [(1, "A farmer has 5 cows and 3 goats and sells 6 of them at the market"),
         (2, "A farmer has 4 cows and 4 goats and sells 4 of them at the market"),
         (3, "A farmer has 6 cows and 3 goats and sells 7 of them at the market"),
         (4, "They asked: who painted the ceiling? Nobody knew. Is 9 prime?"),
         (5, "Someone painted the ceiling.")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_items(documents, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (4, 2): False, (4, 3): True}


def test_values_written_differently(spark):
    """Made-up questions whose values come back as two words, as a word, or with the unit attached."""
    items = spark.createDataFrame(
        [(1, "A runner in Paris starts at noon and covers 5 km before the rain sets in"),
         (2, "The shop sells 5 pens a day, so how many pens does it sell in a week")],
        "item_id long, text string")
    documents = spark.createDataFrame(
        [(1, "A runner in New York starts at noon and covers 7 km before the rain sets in"),
         (2, "A runner in Paris starts at noon and covers 7km before the rain sets in"),
         (3, "A runner in Rio de Janeiro starts at noon and covers 7km. The rain sets in"),
         (4, "The shop sells seven pens a day, so how many pens does it sell in a week"),
         (5, "The shop sells two hundred pens a day, so how many pens does it sell in a week"),
         (6, "so the shop sells five pens a day, so how many pens does it sell in a week")],
        "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_items(documents, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (4, 2): True, (5, 2): True, (6, 2): False}


def test_items_placed_in_given_documents(spark, sf01):
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    whole = {(d.doc_id, i.item_id) for d in documents for i in items
             if i.text and i.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf01).collect()}
    assert whole and whole <= got and len(got - whole) <= 0.02 * len(whole)


def test_empty_tables(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_items(documents, items.limit(0)).count() == 0
    assert find_items(documents.limit(0), items).count() == 0
