"""Levels, settings and inheritance chains, kept as data.

The operators read these tables instead of hard-coding one branch per level,
so another hierarchy only needs new rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Level ids and their names (entity types with logic).
LEVEL_NAMES = {1: "client", 2: "plan", 5: "treatment_client", 6: "treatment_plan"}
SUPPORTED_LEVELS = (1, 2, 5, 6)
DEFAULT_LEVEL = 9

# Sheet hierarchy labels in matching form (lower case) and their levels.
HIERARCHY_LEVELS = {"client": 1, "plan": 2, "client treatment": 5, "plan treatment": 6}
CLIENT_LEVELS = (1, 5)
PLAN_LEVELS = (2, 6)
TREATMENT_LEVELS = (5, 6)

# The five configuration settings, by setting_id.
CONFIG_SETTINGS = {
    1: "show_incentives",
    2: "provider_type",
    3: "minimum_incentive_amount",
    4: "maximum_incentive_amount",
    5: "percentage_of_savings",
}
# Tier amounts, by setting_id, with the tier number each one addresses.
TIER_SETTINGS = {6: "static_tier_1", 7: "static_tier_2", 8: "static_tier_3"}
TIER_NUMBER = {6: 1, 7: 2, 8: 3}
NUMERIC_SETTINGS = (3, 4, 5)

# Inheritance chains: for a scope at a level, the override levels searched in
# order, the scope column holding that override's entity, and whether the
# override is per procedure. The setting's default comes last.
CHAINS: dict[int, list[tuple[int, str, bool]]] = {
    1: [(1, "client_id", False)],
    2: [(2, "plan_id", False), (1, "client_id", False)],
    5: [(5, "client_id", True), (1, "client_id", False)],
    6: [(6, "plan_id", True), (5, "client_id", True), (2, "plan_id", False),
        (1, "client_id", False)],
}

# Operations of a change row.
OPERATION_IDS = {"update": 1, "insert": 2, "delete": 3}


def level_name(level: str = "level"):
    """Level name as text; ids without a name give their number as text."""
    expr = F.col(level).cast("string")
    for lid, name in sorted(LEVEL_NAMES.items(), reverse=True):
        expr = F.when(F.col(level) == lid, F.lit(name)).otherwise(expr)
    return expr


def config_defaults(catalog: DataFrame) -> dict[int, str | None]:
    """Default values of the configuration settings.

    The setting catalog is a fixed dimension of a few dozen rows, so its five
    defaults are read once and inlined into plans as literals.
    """
    rows = (catalog.filter(F.col("setting_id").isin(list(CONFIG_SETTINGS)))
            .select("setting_id", "default_value").collect())
    found = {r["setting_id"]: r["default_value"] for r in rows}
    return {sid: found.get(sid) for sid in CONFIG_SETTINGS}
