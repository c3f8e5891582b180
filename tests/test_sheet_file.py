"""Reading a sheet export from CSV: header matching, text cells, file-order line numbers."""

from __future__ import annotations

from strata.operators.sheets import check_sheet_columns, error_report, flag_rows, kept_rows
from strata.sources.sheets import read_sheet_file
from strata.sources import Tables

import example_state

# A made-up export: headers in other case, one with a trailing space, one extra column,
# and a quoted note holding a comma.
CSV = """hierarchy,CLIENT NAME,Plan Name,Treatment Code,Treatment Category,Treatment Name,Note,DI Savings,DI Max Incentive,DI Min Incentive,Static Tier 1,Static Tier 2,Static Tier 3,Incentive Type,Modify Type ,Ticket,Extra
Client,Birch,,,,,"first, line",20,300,10,,,,Dynamic,insert,T-1,x
Plan,Acme,Silver,,,,,,,,,,,CTO,update,T-1,y
Client,Cedar,,,,,,101,10,10,,,,Dynamic,update,,z
"""


def test_read_and_validate(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(CSV)
    rows, upload = read_sheet_file(spark, str(path), sheet_id=7, ticket="T-1")
    got = rows.orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3]
    assert got[0].note == "first, line" and got[0].di_savings == "20"
    assert got[2].client_name == "Cedar" and got[2].ticket is None
    status = {r.column_name: r.status for r in check_sheet_columns(upload).collect()}
    assert status["Extra"] == "extra" and status["Modify Type"] == "match"
    assert list(status.values()).count("match") == 16

    state = Tables.at(spark, example_state.write(spark, str(tmp_path / "tables")))
    errors = {(r.line_no, r.error_type)
              for r in error_report(flag_rows(kept_rows(rows), state)).collect()}
    assert errors == {(3, "Client"), (3, "DI Savings"), (3, "Incentive Type Parameters"),
                      (3, "Ticket")}


def test_repeated_and_blank_headers(spark, tmp_path):
    path = tmp_path / "odd.csv"
    path.write_text("Note,Ticket,,Note,Modify Type,\nfirst,T-2,x,second,update,y\n")
    rows, upload = read_sheet_file(spark, str(path), sheet_id=8)
    row = rows.first()
    assert (row.note, row.ticket, row.modify_type, row.line_no) == ("first", "T-2", "update", 1)
    assert upload.first().column_names == ["Note", "Ticket", "", "Note", "Modify Type", ""]
    found = {r.column_name: r.status for r in check_sheet_columns(upload).collect()}
    assert found["Note"] == "match" and found[""] == "extra" and found["Client Name"] == "missing"
