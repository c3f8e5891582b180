"""Stored overrides: one value per key, per-level lookup frames and exact lookups.

The key (level, entity_id, procedure_id, setting_id) should be unique but is
not enforced. Every read resolves repeats the same way: the row with the
latest date_modified wins, then the greatest value. The resolution is one
grouped max over a struct, which Spark aggregates partially on the map side,
so a key repeated in a third of all rows still collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.catalog import CONFIG_SETTINGS

KEY = ["level", "entity_id", "procedure_id", "setting_id"]


def _winner(value_cols: list[str]):
    return F.max(F.struct("date_modified", *value_cols))


def resolve_overrides(overrides: DataFrame) -> DataFrame:
    """One row per override key: the winning setting_value and its modified_reason."""
    w = (overrides.groupBy(*KEY)
         .agg(_winner(["setting_value", "modified_reason", "modified_by"]).alias("w")))
    return w.select(*KEY, "w.setting_value", "w.modified_reason", "w.modified_by",
                    "w.date_modified")


def overrides_at(keys: DataFrame, overrides: DataFrame) -> DataFrame:
    """Override rows whose key is among `keys` (procedure_id null-safe).

    A semi join first, so that only the rows of the touched keys reach the
    resolving shuffle; with a small key set Spark broadcasts it at run time.
    """
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in KEY]).distinct()
    cond = ((overrides["level"] == k["_k_level"]) & (overrides["entity_id"] == k["_k_entity_id"])
            & overrides["procedure_id"].eqNullSafe(k["_k_procedure_id"])
            & (overrides["setting_id"] == k["_k_setting_id"]))
    return overrides.join(k, cond, "left_semi")


def level_settings(overrides: DataFrame, level: int, per_procedure: bool,
                   prefix: str) -> DataFrame:
    """The five configuration values stored at one level, one row per scope there.

    Grouped by (entity_id[, procedure_id]) so that the output is already
    partitioned on the key it is joined on. Client and plan levels only hold
    rows without a procedure; treatment levels only rows with one.
    """
    keys = ["entity_id", "procedure_id"] if per_procedure else ["entity_id"]
    proc = F.col("procedure_id").isNotNull() if per_procedure else F.col("procedure_id").isNull()
    rows = overrides.filter((F.col("level") == level) & proc
                            & F.col("setting_id").isin(list(CONFIG_SETTINGS)))
    aggs = [F.max(F.when(F.col("setting_id") == sid,
                         F.struct("date_modified", "setting_value"))).alias(f"w{sid}")
            for sid in CONFIG_SETTINGS]
    grouped = rows.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col(f"w{sid}.setting_value").alias(f"{prefix}{sid}")
                                   for sid in CONFIG_SETTINGS])


def stored_values(keys: DataFrame, overrides: DataFrame) -> DataFrame:
    """For each key, the resolved override stored at exactly that scope, or null.

    `keys` carries the four key columns; procedure_id matches null-safely.
    """
    resolved = resolve_overrides(overrides_at(keys, overrides)).select(
        *[F.col(c).alias(f"_{c}") for c in KEY], F.col("setting_value").alias("value_stored"))
    cond = ((keys["level"] == resolved["_level"])
            & (keys["entity_id"] == resolved["_entity_id"])
            & keys["procedure_id"].eqNullSafe(resolved["_procedure_id"])
            & (keys["setting_id"] == resolved["_setting_id"]))
    return (keys.join(resolved, cond, "left")
            .drop(*[f"_{c}" for c in KEY]))
