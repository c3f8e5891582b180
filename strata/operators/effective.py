"""Effective settings: the first non-null override along a scope's chain.

Per scope level, the scopes are left-joined once to each level of their chain
(see catalog.CHAINS) and the five values are coalesced, then the default.
Each chain level is pre-aggregated on exactly the key it is joined on, so the
override side of every join is already partitioned and the scope side is
never multiplied by the number of settings. Levels are processed separately
and unioned, so no join carries null keys for rows of other levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.catalog import CHAINS, CONFIG_SETTINGS, DEFAULT_LEVEL, config_defaults
from strata.operators.overrides import level_settings
from strata.session import cut
from strata.sources import Tables


def _link_prefix(pos: int) -> str:
    return f"_c{pos}_"


def chain_values(scopes: DataFrame, t: Tables, defaults: dict[int, str | None] | None = None,
                 skip_own: bool = False) -> DataFrame:
    """Adds value_<sid> and source_<sid> for the five configuration settings.

    `scopes` needs level, entity_id, procedure_id, client_id and plan_id; rows
    of levels without a chain are dropped. With `skip_own` the scope's own
    level is left out of its chain: the value it would inherit without its
    own override.
    """
    if defaults is None:
        defaults = config_defaults(t.setting_catalog)
    per_level: dict[tuple[int, bool], DataFrame] = {}
    parts = []
    for level, chain in CHAINS.items():
        rows = scopes.filter(F.col("level") == level)
        links = chain[1:] if skip_own else chain
        for pos, (olevel, ecol, per_proc) in enumerate(links):
            key = (olevel, per_proc)
            if key not in per_level:
                # A written table as join input lets Spark split a client that many share.
                per_level[key] = cut(level_settings(t.setting_overrides, olevel, per_proc, "_v"))
            pre = _link_prefix(pos)
            vals = per_level[key].select(
                F.col("entity_id").alias(f"{pre}e"),
                *([F.col("procedure_id").alias(f"{pre}p")] if per_proc else []),
                *[F.col(f"_v{sid}").alias(f"{pre}{sid}") for sid in CONFIG_SETTINGS])
            cond = rows[ecol] == vals[f"{pre}e"]
            if per_proc:
                cond = cond & (rows["procedure_id"] == vals[f"{pre}p"])
            rows = rows.join(vals, cond, "left")
        outs = []
        for sid in CONFIG_SETTINGS:
            cands = [F.col(f"{_link_prefix(p)}{sid}") for p in range(len(links))]
            dflt = F.lit(defaults.get(sid)).cast("string")
            value = F.coalesce(*cands, dflt) if cands else dflt
            src: Column = F.when(dflt.isNotNull(), F.lit(DEFAULT_LEVEL))
            for p in reversed(range(len(links))):
                src = F.when(cands[p].isNotNull(), F.lit(links[p][0])).otherwise(src)
            outs += [value.alias(f"value_{sid}"), src.cast("int").alias(f"source_{sid}")]
        parts.append(rows.select(*scopes.columns, *outs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def on_chains(scopes: DataFrame, overrides: DataFrame) -> DataFrame:
    """The overrides stored for the clients and plans of some scopes, at the levels of their chains.

    The others can't reach the scopes. Without them, what a join of few scopes holds in memory
    depends on the scopes and not on the whole table.
    """
    links = sorted({(level, entity) for chain in CHAINS.values() for level, entity, _ in chain})
    stack = ", ".join(f"{level}, {entity}" for level, entity in links)
    owners = scopes.selectExpr(f"stack({len(links)}, {stack}) as (level, entity_id)").distinct()
    return overrides.join(owners, ["level", "entity_id"], "left_semi")


def to_long(wide: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per scope and configuration setting: setting_id, value_effective, source_level."""
    stack = ", ".join(f"{sid}, value_{sid}, source_{sid}" for sid in CONFIG_SETTINGS)
    return (wide.selectExpr(
        *[f"`{c}`" for c in key_cols],
        f"stack({len(CONFIG_SETTINGS)}, {stack}) as (setting_id, value_effective, source_level)")
        .withColumn("setting_id", F.col("setting_id").cast("int"))
        .withColumn("source_level", F.col("source_level").cast("int")))


def with_owners(keys: DataFrame, t: Tables) -> DataFrame:
    """Adds client_id and plan_id to keys of (level, entity_id, procedure_id).

    The entity is a client at levels 1 and 5 and a plan at 2 and 6; the
    plan's client comes from benefit_plans whether or not either is active.
    """
    plans = t.benefit_plans.select(F.col("plan_id").alias("_pid"),
                                   F.col("client_id").alias("_pclient"))
    is_plan = F.col("level").isin(2, 6)
    plan_rows = keys.filter(is_plan)
    plan_rows = (plan_rows.join(plans, plan_rows["entity_id"] == plans["_pid"], "left")
                 .withColumn("client_id", F.col("_pclient"))
                 .withColumn("plan_id", F.col("entity_id")).drop("_pid", "_pclient"))
    client_rows = (keys.filter(~is_plan)
                   .withColumn("client_id", F.col("entity_id"))
                   .withColumn("plan_id", F.lit(None).cast("bigint")))
    return client_rows.unionByName(plan_rows)
