"""From sheet rows to proposed setting values and their differences with the state.

Each kept row yields five configuration values, plus three tier amounts at
plan-treatment level, where a blank tier cell means delete. Proposals are
compared with the stored value at exactly their scope, or with the inherited
effective value, and rows that change nothing are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import amount_text, norm, procedure_key, to_amount
from strata.operators.catalog import CONFIG_SETTINGS, TIER_NUMBER, TIER_SETTINGS
from strata.operators.effective import chain_values, on_chains, to_long, with_owners
from strata.operators.entities import named_clients, resolve_rows, shared_procedure_keys
from strata.operators.overrides import stored_values
from strata.operators.sheets import RULES, failing_rows, flag_rows, kept_rows
from strata.operators.tiers import amount_on_active_tier
from strata.session import cut
from strata.sources import Tables

KEY = ["level", "entity_id", "procedure_id", "setting_id"]
DERIVED = [*CONFIG_SETTINGS.values(), *TIER_SETTINGS.values()]


def derive_settings(rows: DataFrame) -> DataFrame:
    """Adds the eight proposed values and is_bad to sheet rows.

    The three DI numbers are taken as typed ('0' when empty); provider and
    show follow the incentive type. Tier amounts exist only on Plan Treatment
    rows: the trimmed cell as a two-decimal text, null for a blank cell, and
    null with is_bad set when the text is not a number.
    """
    itype = norm("incentive_type")
    plan_treatment = norm("hierarchy") == "plan treatment"
    out = rows.withColumns({
        "show_incentives": F.when(itype == "cto", "false").otherwise("true"),
        "provider_type": F.when(itype == "dynamic", "dynamic").otherwise("smartshopper"),
        "percentage_of_savings": F.coalesce("di_savings", F.lit("0")),
        "maximum_incentive_amount": F.coalesce("di_max_incentive", F.lit("0")),
        "minimum_incentive_amount": F.coalesce("di_min_incentive", F.lit("0")),
    })
    bad: Column = F.lit(False)
    tiers = {}
    for name in TIER_SETTINGS.values():
        cell = F.trim(F.col(name))
        blank = cell.isNull() | (cell == "")
        value = to_amount(name)
        tiers[name] = F.when(plan_treatment & ~blank, amount_text(value))
        bad = bad | (plan_treatment & ~blank & value.isNull())
    # is_bad reads the typed cells, so it is computed alongside the tier values.
    return out.withColumns({**tiers, "is_bad": F.coalesce(bad, F.lit(False))})


def derive_sheet_settings(t: Tables) -> DataFrame:
    """The eight proposed values of every distinct kept sheet row."""
    return (derive_settings(kept_rows(t.sheet_rows))
            .select("sheet_id", "line_no", "show_incentives", "provider_type",
                    "percentage_of_savings", "maximum_incentive_amount",
                    "minimum_incentive_amount", *TIER_SETTINGS.values(), "is_bad").distinct())


def melt_rows(resolved: DataFrame, catalog: DataFrame, names: bool = False) -> DataFrame:
    """One row per (row, setting): five per row, eight at level 6, before de-duplication.

    Setting ids come from the catalog by name; the catalog is a fixed
    dimension of a few dozen rows, so it is broadcast.
    """
    derived = derive_settings(resolved)
    stack = ", ".join(f"'{n}', `{n}`" for n in DERIVED)
    extra = ["entity_name"] if names else []
    long = derived.selectExpr("sheet_id", "line_no", "level", "entity_id", "procedure_id", *extra,
                              f"stack({len(DERIVED)}, {stack}) as (setting_name, value_new)")
    long = long.filter(~F.col("setting_name").isin(list(TIER_SETTINGS.values()))
                       | (F.col("level") == 6))
    ids = F.broadcast(catalog.select("setting_id", "setting_name"))
    return long.join(ids, "setting_name").drop("setting_name")


def resolved_kept_rows(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    rows = kept_rows(t.sheet_rows) if rows is None else rows
    return resolve_rows(rows, t).filter(F.col("status") == "ok")


def melt_sheet_settings(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """Proposed value per (sheet, scope, setting, value); line_no the smallest contributing line."""
    return melt_resolved(resolved_kept_rows(t, rows), t.setting_catalog)


def melt_resolved(resolved: DataFrame, catalog: DataFrame, names: bool = False) -> DataFrame:
    """As melt_sheet_settings, for rows that already carry their resolved scope.

    With `names`, the matched entity name is kept too (one name per entity).
    """
    melted = melt_rows(resolved, catalog, names)
    extra = [F.min("entity_name").alias("entity_name")] if names else []
    return (melted.groupBy("sheet_id", *KEY, "value_new")
            .agg(F.min("line_no").alias("line_no"), *extra)
            .select("sheet_id", "line_no", *KEY, "value_new",
                    *(["entity_name"] if names else [])))


def conflicting_keys(melted: DataFrame) -> DataFrame:
    """Keys one sheet sets to two or more distinct values (null counts as a value)."""
    return (melted.groupBy("sheet_id", *KEY)
            .agg((F.countDistinct("value_new")
                  + F.max(F.col("value_new").isNull().cast("int"))).alias("n_values"),
                 F.countDistinct("line_no").alias("n_lines"))
            .filter(F.col("n_values") >= 2)
            .select("sheet_id", *KEY, F.col("n_values").cast("bigint"),
                    F.col("n_lines").cast("bigint")))


def conflicting_sheet_keys(t: Tables) -> DataFrame:
    """Scopes and settings that one sheet sets to different values on different lines."""
    return conflicting_keys(melt_rows(resolved_kept_rows(t), t.setting_catalog))


def quarantine(t: Tables, rows: DataFrame | None = None,
               valid_rivals: bool = False) -> DataFrame:
    """Every distinct kept row with accepted and the first reason it is rejected.

    Reasons in order: validation, unsupported level, unresolved entity,
    ambiguous entity, bad procedure key (no key, or a key shared by two
    catalog codes), conflict (the sheet gives one of its keys another value;
    with `valid_rivals`, on a row that passes validation).
    """
    rows = kept_rows(t.sheet_rows) if rows is None else rows
    # The names of other clients and their plans would only take up memory.
    t = t.replace(client_accounts=cut(named_clients(rows, t)))
    flagged = flag_rows(rows, t)
    flagged = flagged.withColumn("_fail", failing_rows(flagged)).drop(*RULES)
    resolved = resolve_rows(flagged, t)
    shared = shared_procedure_keys(t).select(F.col("procedure_id").alias("_sk"),
                                             F.lit(True).alias("_shared"))
    resolved = resolved.withColumn("_key", procedure_key("treatment_code"))
    resolved = cut(resolved.join(shared, resolved["_key"] == shared["_sk"], "left"))
    able = (F.col("status") == "ok") & (~F.col("_fail") if valid_rivals else F.lit(True))
    melted = melt_rows(resolved.filter(able), t.setting_catalog)
    conflicts = conflicting_keys(melted).select(*[F.col(c).alias(f"_x_{c}")
                                                  for c in ["sheet_id", *KEY]])
    cond = ((melted["sheet_id"] == conflicts["_x_sheet_id"])
            & (melted["level"] == conflicts["_x_level"])
            & (melted["entity_id"] == conflicts["_x_entity_id"])
            & melted["procedure_id"].eqNullSafe(conflicts["_x_procedure_id"])
            & (melted["setting_id"] == conflicts["_x_setting_id"]))
    lines = (melted.join(conflicts, cond, "left_semi").select("sheet_id", "line_no").distinct()
             .withColumn("_conflict", F.lit(True)))
    out = resolved.join(lines, ["sheet_id", "line_no"], "left")
    treat = F.col("level").isin(5, 6)
    reason = (F.when(F.col("_fail"), "validation")
              .when(F.col("level").isNull(), "unsupported level")
              .when(F.col("entity_status") == "unresolved", "unresolved entity")
              .when(F.col("entity_status") == "ambiguous", "ambiguous entity")
              .when(treat & (F.col("_key").isNull() | F.col("_shared").isNotNull()),
                    "bad procedure key")
              .when(F.col("_conflict"), "conflict"))
    return (out.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_fail", "_key", "_sk", "_shared", "_conflict"))


def quarantine_sheet_rows(t: Tables) -> DataFrame:
    """(sheet_id, line_no, accepted, reason) of every distinct kept row."""
    return quarantine(t).select("sheet_id", "line_no", "accepted", "reason").distinct()


def proposal_keys(melted: DataFrame, settings: list[int]) -> DataFrame:
    return melted.filter(F.col("setting_id").isin(settings)).select(*KEY).distinct()


def stored_setting_values(t: Tables, melted: DataFrame | None = None) -> DataFrame:
    """For each proposed configuration key, the override stored exactly there, or null."""
    melted = melt_sheet_settings(t) if melted is None else melted
    keys = proposal_keys(melted, list(CONFIG_SETTINGS))
    return stored_values(keys, t.setting_overrides).select(*KEY, "value_stored")


def effective_setting_values(t: Tables, melted: DataFrame | None = None) -> DataFrame:
    """For each proposed configuration key, the inherited value and its source level."""
    melted = melt_sheet_settings(t) if melted is None else melted
    scopes = melted.filter(F.col("setting_id").isin(list(CONFIG_SETTINGS))).select(
        "level", "entity_id", "procedure_id").distinct()
    plans = t.benefit_plans.join(scopes.filter(F.col("level").isin(2, 6)).select(
        F.col("entity_id").alias("plan_id")), "plan_id", "left_semi")
    scopes = cut(with_owners(scopes, t.replace(benefit_plans=plans)))
    wide = chain_values(scopes, t.replace(
        setting_overrides=on_chains(scopes, t.setting_overrides)))
    long = to_long(wide, ["level", "entity_id", "procedure_id"])
    return _semi(long, proposal_keys(melted, list(CONFIG_SETTINGS)))


def _semi(df: DataFrame, keys: DataFrame) -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in KEY])
    cond = ((df["level"] == k["_k_level"]) & (df["entity_id"] == k["_k_entity_id"])
            & df["procedure_id"].eqNullSafe(k["_k_procedure_id"])
            & (df["setting_id"] == k["_k_setting_id"]))
    return df.join(k, cond, "left_semi")


def current_tier_amounts(t: Tables, melted: DataFrame | None = None) -> DataFrame:
    """For each proposed level-6 tier key, the active tier and its live amount as text."""
    melted = cut(melt_sheet_settings(t)) if melted is None else melted
    keys = (melted.filter((F.col("level") == 6) & F.col("setting_id").isin(list(TIER_SETTINGS)))
            .select("entity_id", "procedure_id", "setting_id").distinct())
    tn = F.lit(None).cast("int")
    for sid, n in TIER_NUMBER.items():
        tn = F.when(F.col("setting_id") == sid, F.lit(n)).otherwise(tn)
    keys = keys.withColumn("tier_number", tn)
    out = amount_on_active_tier(keys, t)
    return out.select("entity_id", "procedure_id", "setting_id", "tier_id",
                      amount_text("amount_live").alias("amount_old"))


def old_values(t: Tables, melted: DataFrame, baseline: str) -> DataFrame:
    """Proposals with value_old (stored or effective) and value_old_stored.

    Tier proposals also carry tier_id, null when the plan has no active tier
    of that number.
    """
    melted = cut(melted)
    cfg = melted.filter(F.col("setting_id").isin(list(CONFIG_SETTINGS)))
    stored = stored_setting_values(t, melted)
    cfg = cfg.join(stored, _null_safe_key(cfg, stored), "left").select(
        cfg["*"], stored["value_stored"].alias("value_old_stored"))
    if baseline == "effective":
        eff = effective_setting_values(t, melted)
        cfg = cfg.join(eff, _null_safe_key(cfg, eff), "left").select(
            cfg["*"], eff["value_effective"].alias("value_old"))
    elif baseline == "stored":
        cfg = cfg.withColumn("value_old", F.col("value_old_stored"))
    else:
        raise ValueError(f"baseline must be 'stored' or 'effective', not {baseline!r}")
    tiers = melted.filter((F.col("level") == 6) & F.col("setting_id").isin(list(TIER_SETTINGS)))
    amounts = current_tier_amounts(t, melted)
    tiers = (tiers.join(amounts, ["entity_id", "procedure_id", "setting_id"], "left")
             .withColumn("value_old", F.col("amount_old"))
             .withColumn("value_old_stored", F.col("amount_old"))
             .drop("amount_old"))
    return cfg.withColumn("tier_id", F.lit(None).cast("bigint")).unionByName(tiers)


def _null_safe_key(a: DataFrame, b: DataFrame) -> Column:
    return ((a["level"] == b["level"]) & (a["entity_id"] == b["entity_id"])
            & a["procedure_id"].eqNullSafe(b["procedure_id"])
            & (a["setting_id"] == b["setting_id"]))


def diff_changes(t: Tables, melted: DataFrame, baseline: str = "stored") -> DataFrame:
    """Proposals whose new value differs null-safely (exact text) from the old one."""
    withold = old_values(t, melted, baseline)
    return withold.filter(~F.col("value_new").eqNullSafe(F.col("value_old"))).drop("tier_id")


def classify_operation(new: Column, old_stored: Column) -> Column:
    """delete when the new value is absent, insert when nothing is stored, else update."""
    return (F.when(new.isNull(), "delete").when(old_stored.isNull(), "insert")
            .otherwise("update"))


def diff_changes_stored(t: Tables) -> DataFrame:
    d = diff_changes(t, melt_sheet_settings(t), "stored")
    return d.select("sheet_id", *KEY, "value_new", "value_old")


def diff_changes_effective(t: Tables) -> DataFrame:
    d = diff_changes(t, melt_sheet_settings(t), "effective")
    return d.select("sheet_id", *KEY, "value_new", "value_old", "value_old_stored")
