"""A small hand-made settings state and import sheet with known results.

All names, ids, tickets and values are made up for the tests. Three clients
(one inactive), five plans, two treatment codes, a few overrides at every
level and the tiers of one plan, plus a seven-line sheet covering passing
rows, an empty row and rows breaking several rules.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from strata.sources import SCHEMAS

T0 = dt.datetime(2025, 1, 1)

CATALOG = [
    (1, "show_incentives", "configuration", None, True, 47, "false", "Incentives"),
    (2, "provider_type", "configuration", None, True, 67, "smartshopper", "Incentives"),
    (3, "minimum_incentive_amount", "configuration", None, True, 68, "0", "Incentives"),
    (4, "maximum_incentive_amount", "configuration", None, True, 69, "0", "Incentives"),
    (5, "percentage_of_savings", "configuration", None, True, 70, "0", "Incentives"),
    (6, "static_tier_1", "incentive_amounts", None, True, None, None, "Incentives"),
    (7, "static_tier_2", "incentive_amounts", None, True, None, None, "Incentives"),
    (8, "static_tier_3", "incentive_amounts", None, True, None, None, "Incentives"),
    (9, "copay_override", "treatment_parameter", None, False, None, None, "Treatment"),
]

CLIENTS = [(1, "Acme", "X1", True, T0), (2, "Birch", "X2", True, T0),
           (3, "Cedar", "X3", False, T0)]
PLANS = [(2, 1, "Gold", True, T0), (11, 1, "Silver", True, T0), (20, 2, "Gold", True, T0),
         (21, 2, "Old", False, T0), (30, 3, "Gold", True, T0)]
TREATMENTS = [("10001", "Cleaning", "DEN", True), ("200002", "Crown", "DEN", True)]
OFFERS = [(1, 1, "10001", True), (1, 2, "10001", True), (1, 1, "200002", False),
          (2, 2, "200002", None)]
OVERRIDES = [
    (1, 1, None, 1, "true", None),
    (2, 11, None, 2, "dynamic", None), (2, 11, None, 3, "25", None),
    (2, 11, None, 4, "500", None), (2, 11, None, 5, "30", None),
    (5, 1, 910001, 5, "40", None), (5, 2, 910001, 5, "99", None),
    (6, 20, 910001, 1, "true", None),
]
TIERS = [(21, 2, 1, True, T0), (22, 2, 2, True, T0), (23, 2, 3, True, T0), (29, 2, 1, False, T0)]
AMOUNTS = [
    (1, 21, 200002, Decimal("50.00"), "T-0"), (2, 22, 200002, Decimal("25.00"), None),
    (3, 21, 910001, Decimal("10.00"), None), (4, 29, 200002, Decimal("999.00"), None),
]

HEADER = ["Hierarchy", "Client Name", "Plan Name", "Treatment Code", "Treatment Category",
          "Treatment Name", "Note", "DI Savings", "DI Max Incentive", "DI Min Incentive",
          "Static Tier 1", "Static Tier 2", "Static Tier 3", "Incentive Type", "Modify Type",
          "Ticket"]


def _line(n, hier, client, plan, code, sav, mx, mn, t1, t2, t3, itype, modify, ticket):
    return (1, n, hier, client, plan, code, None, None, None, sav, mx, mn, t1, t2, t3, itype,
            modify, ticket)


SHEET = [
    _line(1, "Plan Treatment", "Acme", "Gold", "200002", None, None, None, "75", None, "5.50",
          "Static", "update", "T-1"),
    _line(2, "Client", "Birch", None, None, "20", "300", "10", None, None, None, "Dynamic",
          "insert", "T-1"),
    _line(3, "Plan", "Acme", "Silver", None, None, None, None, None, None, None, "CTO", "update",
          "T-1"),
    _line(4, None, None, None, None, None, None, None, None, None, None, None, None, None),
    _line(5, "Plan", "Birch", "Silver", None, None, None, None, None, None, None, "CTO",
          "update", "T-1"),
    _line(6, "Client", "Cedar", None, None, "101", "10", "10", None, None, None, "Dynamic",
          "update", None),
    _line(7, "Employer", "Acme", None, None, None, None, None, None, None, None, None, "merge",
          "T-1"),
]


def tables(builds=(), changes=()) -> dict[str, list[tuple]]:
    return {
        "setting_catalog": CATALOG,
        "client_accounts": CLIENTS,
        "benefit_plans": PLANS,
        "treatment_catalog": TREATMENTS,
        "treatment_offers": OFFERS,
        "setting_overrides": [(*o, "seed", T0) for o in OVERRIDES],
        "plan_tiers": TIERS,
        "tier_amounts": [(i, tier, proc, amt, Decimal("0.00"), tier != 29, "seed", T0, T0, None,
                          None, reason) for i, tier, proc, amt, reason in AMOUNTS],
        "sheet_uploads": [(1, "example.xlsx", "tester", T0, "T-1", HEADER)],
        "sheet_rows": SHEET,
        "change_builds": list(builds),
        "build_changes": list(changes),
    }


def write(spark: SparkSession, folder: str, data: dict[str, list[tuple]] | None = None) -> str:
    """Write the tables as `<folder>/<name>.parquet` and return the folder."""
    data = tables() if data is None else data
    for name, rows in data.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
