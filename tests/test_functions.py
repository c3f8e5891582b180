"""Column helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import append_reason, is_int_text, norm, procedure_key, to_amount


def key_of(code):
    if code is None:
        return None
    t = code.strip(" ")
    k = "9" + t if len(t) == 5 else t
    if not re.fullmatch(r"[0-9]+", k):
        return None
    v = int(k)
    return v if v < 2 ** 63 else None


codes = st.one_of(st.none(), st.text(alphabet="0123456789 a٣", max_size=8))


@settings(max_examples=60, deadline=None)
@given(st.lists(codes, min_size=1, max_size=30))
def test_procedure_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(procedure_key("c")).collect()]
    assert got == [key_of(v) for v in values]


def test_text_rules(spark):
    rows = [(" 30",), ("1e2",), ("12.5",), ("-5",), ("٣٠",), ("",), (None,), ("99999999999",),
            ("TRUE ",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(is_int_text("c").alias("i"), to_amount("c").cast("string").alias("a"),
                    norm("c").alias("n")).collect()
    assert [r.i for r in out] == [True, False, False, True, False, False, False, False, False]
    assert [r.a for r in out] == ["30.00", None, "12.50", "-5.00", None, None, None,
                                  "99999999999.00", None]
    assert out[-1].n == "true"


def test_append_reason(spark):
    df = spark.createDataFrame([("T-0", "T-1"), (None, "T-1"), ("", "T-1"), ("T-0", None),
                                (None, None)], "o string, t string")
    got = [r[0] for r in df.select(append_reason("o", "t")).collect()]
    assert got == ["T-0; T-1", "T-1", "; T-1", "T-0", None]


def test_norm_keeps_leading_spaces(spark):
    df = spark.createDataFrame([(" Acme  ",)], "c string")
    assert df.select(norm(F.col("c"))).first()[0] == " acme"


def test_sql_functions_match_columns(spark):
    from strata.functions.sql import register_sql_functions
    register_sql_functions(spark)
    rows = [("10001",), (" 200002 ",), ("12a45",), (None,), ("9999",)]
    spark.createDataFrame(rows, "c string").createOrReplaceTempView("codes_for_sql")
    got = [r[0] for r in spark.sql("SELECT procedure_key(c) FROM codes_for_sql").collect()]
    assert got == [key_of(r[0]) for r in rows]
    assert spark.sql("SELECT append_reason('T-0', 'T-1'), append_reason(NULL, 'T-1'), "
                     "name_key('Acme  ')").first() == ("T-0; T-1", "T-1", "acme")
