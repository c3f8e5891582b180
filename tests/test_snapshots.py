import datetime as dt

from strata.operators.snapshots import (latest_snapshot_diff, program_type_periods,
                                        snapshot_diff)

A, B, C = (dt.date(2026, m, 28) for m in (7, 8, 9))


def test_changes_between_dates(spark):
    rows = [(A, 1, 1, None, 3), (B, 1, 1, None, 1), (C, 1, 1, None, 2), (C, 1, 1, None, 0),
            (B, 5, 1, 7, 1), (C, 6, 1, 7, 0), (B, 2, 9, None, 2), (C, 2, 9, None, 2)]
    t = spark.createDataFrame(rows, "snapshot_date date, level int, entity_id long, "
                                    "procedure_id long, program_type int")
    want = {(1, 1, None, 1, 2), (5, 1, 7, 1, None), (6, 1, 7, None, 0)}
    assert set(map(tuple, snapshot_diff(t).collect())) == want
    assert {(*r[:3], r[4], r[3]) for r in snapshot_diff(t, C, B).collect()} == want
    assert snapshot_diff(t, A, A).count() == 0
    assert snapshot_diff(t.filter("month(snapshot_date) = 7")).count() == 0
    assert snapshot_diff(t.limit(0)).count() == 0


def test_given_snapshots(spark, sf001):
    assert latest_snapshot_diff(spark, sf001).count() > 0


def test_periods_end_with_a_change_or_a_missed_date(spark):
    days = [dt.date(2026, m, 28) for m in range(1, 7)]
    runs = {(1, 1, None): "001 11", (2, 7, None): "   3  ", (6, 7, 9): "222222", (6, 7, 8): "1     "}
    rows = [(day, *scope, int(kind)) for scope, kinds in runs.items()
            for day, kind in zip(days, kinds) if kind != " "]
    rows += [rows[0], (days[0], 6, 7, 9, 1)]  # repeated rows; the largest type counts
    t = spark.createDataFrame(rows, "snapshot_date date, level int, entity_id long, "
                                    "procedure_id long, program_type int")
    got = sorted((r[1], r[2] or 0, days.index(r[3]), days.index(r[4]), *r[5:])
                 for r in program_type_periods(t).collect())
    assert got == [(1, 0, 0, 1, 0, 2, False), (1, 0, 2, 2, 1, 1, False), (1, 0, 4, 5, 1, 2, True),
                   (7, 0, 3, 3, 3, 1, False), (7, 8, 0, 0, 1, 1, False), (7, 9, 0, 5, 2, 6, True)]
    assert program_type_periods(t.limit(0)).count() == 0
