"""Applying and reverting builds as set operations.

A deploy never loops over change rows: the next override table is one anti
join of the live table against the build's keys plus the build's non-null
values, and the next amounts table is one left join of the live amounts
against the build's tier actions plus the inserted rows. The number of Spark
jobs therefore does not grow with the size of a build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import amount_text, append_reason, ntz, to_amount
from strata.operators.builds import headers, max_id
from strata.operators.catalog import CONFIG_SETTINGS, TIER_NUMBER, TIER_SETTINGS
from strata.operators.numbering import number_within
from strata.operators.overrides import KEY, overrides_at, resolve_overrides
from strata.operators.tiers import amount_on_active_tier
from strata.sources import SCHEMAS, Tables

OVERRIDE_COLUMNS = SCHEMAS["setting_overrides"].fieldNames()
AMOUNT_COLUMNS = SCHEMAS["tier_amounts"].fieldNames()


def _is_tier(c_level: Column, c_setting: Column) -> Column:
    return (c_level == 6) & c_setting.isin(list(TIER_SETTINGS))


def _with_audit(rows: DataFrame, ticket: str | None) -> DataFrame:
    """Adds ticket, and restarted (false), unless rows bring their own.

    Changes that sum up several builds carry the tickets of all of them; `restarted` says that the
    value was removed in between, so that its earlier reasons are gone.
    """
    if "ticket" not in rows.columns:
        rows = rows.withColumn("ticket", F.lit(ticket).cast("string"))
    return rows if "restarted" in rows.columns else rows.withColumn("restarted", F.lit(False))


def config_changes(detail: DataFrame, ticket: str | None = None) -> DataFrame:
    """Configuration rows of a detail, one per key (the largest detail_id wins a repeat)."""
    rows = _with_audit(detail.filter(F.col("setting_id").isin(list(CONFIG_SETTINGS))), ticket)
    w = rows.groupBy(*KEY).agg(
        F.max(F.struct("detail_id", "value_new", "ticket", "restarted")).alias("w"))
    return w.select(*KEY, "w.value_new", "w.ticket", "w.restarted")


def _key_match(a: DataFrame, b: DataFrame, prefix: str) -> Column:
    return ((a["level"] == b[f"{prefix}level"]) & (a["entity_id"] == b[f"{prefix}entity_id"])
            & a["procedure_id"].eqNullSafe(b[f"{prefix}procedure_id"])
            & (a["setting_id"] == b[f"{prefix}setting_id"]))


def apply_settings(overrides: DataFrame, detail: DataFrame, ticket: str | None, actor: str,
                   at: dt.datetime) -> DataFrame:
    """The next override table after a build's configuration changes.

    Rows at keys the build does not touch are kept as they are, repeats
    included. Each build key is replaced by one row holding value_new, with
    the ticket appended to the reason it had; a null value_new removes it.
    """
    changes = config_changes(detail, ticket)
    keys = changes.select(*[F.col(c).alias(f"_b_{c}") for c in KEY])
    kept = overrides.join(keys, _key_match(overrides, keys, "_b_"), "left_anti")
    old = resolve_overrides(overrides_at(changes, overrides)).select(*[F.col(c).alias(f"_o_{c}") for c in KEY],
                                              F.col("modified_reason").alias("_old_reason"))
    new = (changes.filter(F.col("value_new").isNotNull())
           .join(old, _key_match(changes, old, "_o_"), "left"))
    new = new.select(*KEY, F.col("value_new").alias("setting_value"),
                     append_reason(F.when(~F.col("restarted"), F.col("_old_reason")),
                                   F.col("ticket")).alias("modified_reason"),
                     F.lit(actor).alias("modified_by"),
                     ntz(at).alias("date_modified"))
    return kept.select(*OVERRIDE_COLUMNS).unionByName(new.select(*OVERRIDE_COLUMNS))


def tier_actions(detail: DataFrame, t: Tables) -> DataFrame:
    """Each tier change with its active tier, live amount, typed new amount and action.

    action: 'reject' when there is no active tier for a non-null amount,
    'delete' when the new amount is null, 'insert' when nothing is live,
    else 'update'.
    """
    rows = detail.filter(_is_tier(F.col("level"), F.col("setting_id")))
    tn = F.lit(None).cast("int")
    for sid, n in TIER_NUMBER.items():
        tn = F.when(F.col("setting_id") == sid, F.lit(n)).otherwise(tn)
    rows = rows.withColumn("tier_number", tn)
    rows = amount_on_active_tier(rows, t)
    new = to_amount("value_new")
    action = (F.when(F.col("tier_id").isNull() & new.isNotNull(), "reject")
              .when(new.isNull(), "delete")
              .when(F.col("amount_live").isNull(), "insert").otherwise("update"))
    return rows.withColumn("amount_new", new).withColumn("action", action)


def apply_amounts(amounts: DataFrame, actions: DataFrame, ticket: str | None, actor: str,
                  at: dt.datetime) -> DataFrame:
    """The next tier amounts table after a build's tier actions.

    Updates rewrite the active rows of (tier, procedure) with the new amount,
    modified stamps and the ticket appended to the reason; deletes drop them;
    inserts add one active row with nominal amount 0.00. Rejected actions
    change nothing. New rows take ids after the largest amount_id. An amount that was deleted and
    set again in between (restarted) is deleted and inserted anew.
    """
    actions = _with_audit(actions, ticket)
    anew = F.col("restarted") & (F.col("action") == "update")
    touch = (actions.filter(F.col("action").isin("update", "delete"))
             .withColumn("action", F.when(anew, "delete").otherwise(F.col("action")))
             .groupBy("tier_id", "procedure_id")
             .agg(F.max(F.struct("detail_id", "action", "amount_new", "ticket")).alias("w"))
             .select(F.col("tier_id").alias("_t"), F.col("procedure_id").alias("_p"),
                     F.col("w.action").alias("_action"), F.col("w.amount_new").alias("_new"),
                     F.col("w.ticket").alias("_ticket")))
    j = amounts.join(touch, (amounts["tier_id"] == touch["_t"])
                     & (amounts["procedure_id"] == touch["_p"]) & amounts["is_active"], "left")
    j = j.filter(F.col("_action").isNull() | (F.col("_action") != "delete"))
    upd = F.col("_action") == "update"
    kept = j.select(*[
        F.when(upd, F.col("_new")).otherwise(F.col("amount")).alias("amount") if c == "amount"
        else F.when(upd, F.lit(actor)).otherwise(F.col("modified_by")).alias(c)
        if c == "modified_by"
        else F.when(upd, ntz(at)).otherwise(F.col(c)).alias(c)
        if c == "date_modified"
        else F.when(upd, append_reason(F.col(c), F.col("_ticket"))).otherwise(F.col(c)).alias(c)
        if c == "modified_reason"
        else F.col(c)
        for c in AMOUNT_COLUMNS])
    ins = (actions.filter((F.col("action") == "insert") | anew)
           .groupBy("tier_id", "procedure_id")
           .agg(F.max(F.struct("detail_id", "amount_new", "ticket")).alias("w"))
           .select("tier_id", "procedure_id", F.col("w.amount_new").alias("amount"), "w.ticket"))
    base = max_id(amounts, "amount_id")
    ins = number_within(ins.withColumn("_g", F.lit(1)), ["_g"],
                        [F.col("tier_id").asc(), F.col("procedure_id").asc()], "_n")
    ts = ntz(at)
    ins = ins.select(
        (F.lit(base) + F.col("_n")).cast("bigint").alias("amount_id"), "tier_id", "procedure_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.lit(0).cast("decimal(18,2)").alias("nominal_amount"), F.lit(True).alias("is_active"),
        F.lit(actor).alias("added_by"), ts.alias("date_added"), ts.alias("date_active"),
        F.lit(None).cast("string").alias("modified_by"),
        F.lit(None).cast("timestamp_ntz").alias("date_modified"),
        F.col("ticket").alias("modified_reason"))
    return kept.unionByName(ins)


def live_values(detail: DataFrame, t: Tables) -> DataFrame:
    """Adds `live`: the stored override at exactly the key, or for tier keys the
    active amount on the plan's active tier as two-decimal text."""
    cfg = detail.filter(~_is_tier(F.col("level"), F.col("setting_id")))
    res = resolve_overrides(overrides_at(cfg, t.setting_overrides)).select(
        *[F.col(c).alias(f"_o_{c}") for c in KEY], F.col("setting_value").alias("live"))
    cfg = cfg.join(res, _key_match(cfg, res, "_o_"), "left").drop(*[f"_o_{c}" for c in KEY])
    tiers = tier_actions(detail, t)
    tiers = tiers.withColumn("live", amount_text("amount_live")).select(*cfg.columns)
    return cfg.unionByName(tiers)


def drift(detail: DataFrame, t: Tables, expected: Column,
          also_accept: Column | None = None) -> DataFrame:
    """Change rows whose live value differs null-safely from `expected`.

    `also_accept` names a second value that is not drift (a resumed deploy
    accepts a key that already holds its new value).
    """
    rows = live_values(detail.withColumn("expected", expected), t)
    bad = ~F.col("live").eqNullSafe(F.col("expected"))
    if also_accept is not None:
        rows = rows.withColumn("_alt", also_accept)
        bad = bad & ~F.col("live").eqNullSafe(F.col("_alt"))
    return rows.filter(bad)


def detect_build_drift(t: Tables, build_id: int) -> DataFrame:
    """Keys of a build whose live value is not what the build expects.

    A deployed build expects its new values; any other build its old ones.
    """
    h = headers(t.change_builds).filter(F.col("build_id") == build_id).select(
        "build_id", F.col("is_deployed").alias("_deployed"))
    d = t.build_changes.filter(F.col("build_id") == build_id).join(h, "build_id", "left")
    expected = F.when(F.coalesce("_deployed", F.lit(False)), F.col("value_new")).otherwise(
        F.col("value_old"))
    return drift(d, t, expected).select("detail_id", "level", "entity_id", "procedure_id",
                                        "setting_id", "expected", "live")


def drift_audit_all_deployed(t: Tables) -> DataFrame:
    """For every deployed build: detail rows, drifted rows, and whether it can roll back.

    All builds are checked in one pass: one join of every deployed change row
    with the live state, not one job per build.
    """
    dep = headers(t.change_builds).filter(F.col("is_deployed")).select("build_id")
    d = t.build_changes.join(dep, "build_id", "left_semi")
    total = d.groupBy("build_id").agg(F.count(F.lit(1)).alias("total"))
    drifted = (drift(d, t, F.col("value_new")).groupBy("build_id")
               .agg(F.count(F.lit(1)).alias("drifted")))
    return (dep.join(total, "build_id", "left").join(drifted, "build_id", "left")
            .select("build_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("drifted", F.lit(0)).cast("bigint").alias("drifted"))
            .withColumn("can_roll_back", F.col("drifted") == 0))


def invert_detail(detail: DataFrame, restore: str = "exact") -> DataFrame:
    """Change rows that undo a build; the operation is recomputed from the values.

    exact swaps old and new. pinned writes back the old effective value for
    configuration settings (and the old amount for tiers).
    """
    if restore == "exact":
        back = F.col("value_old")
    elif restore == "pinned":
        back = F.when(F.col("setting_id").isin(list(CONFIG_SETTINGS)),
                      F.col("value_old_effective")).otherwise(F.col("value_old"))
    else:
        raise ValueError(f"restore must be 'exact' or 'pinned', not {restore!r}")
    out = detail.withColumn("_back", back).withColumn("_fwd", F.col("value_new"))
    op = (F.when(F.col("value_new").isNull(), "delete")
          .when(F.col("value_old").isNull(), "insert").otherwise("update"))
    return (out.withColumn("value_new", F.col("_back")).withColumn("value_old", F.col("_fwd"))
            .withColumn("operation", op).drop("_back", "_fwd"))


def mark_build(builds: DataFrame, build_id: int, rollback: bool, at: dt.datetime) -> DataFrame:
    """The ledger with one build marked deployed, or rolled back, at `at`."""
    return _marked(builds, F.col("build_id") == build_id, rollback, at)


def mark_builds(builds: DataFrame, ids: DataFrame, rollback: bool, at: dt.datetime) -> DataFrame:
    """As mark_build, for all build_ids in `ids`."""
    hits = ids.select(F.col("build_id").alias("_hit")).distinct()
    joined = builds.join(hits, builds["build_id"] == hits["_hit"], "left")
    return _marked(joined, F.col("_hit").isNotNull(), rollback, at).select(*builds.columns)


def _marked(builds: DataFrame, hit: Column, rollback: bool, at: dt.datetime) -> DataFrame:
    ts = ntz(at)
    if rollback:
        return builds.withColumns({
            "is_deployed": F.when(hit, F.lit(False)).otherwise(F.col("is_deployed")),
            "date_last_rolled_back": F.when(hit, ts).otherwise(F.col("date_last_rolled_back"))})
    return builds.withColumns({
        "is_deployed": F.when(hit, F.lit(True)).otherwise(F.col("is_deployed")),
        "date_last_deployed": F.when(hit, ts).otherwise(F.col("date_last_deployed"))})
