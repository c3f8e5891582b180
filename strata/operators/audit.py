"""Data-quality audits of the live state: keys, orphans, stale amounts, reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import append_reason, norm
from strata.operators.builds import headers
from strata.operators.catalog import CONFIG_SETTINGS, SUPPORTED_LEVELS
from strata.operators.effective import chain_values, to_long, with_owners
from strata.operators.overrides import KEY, resolve_overrides
from strata.operators.tiers import TIER_NUMBERS
from strata.sources import Tables


def override_key_audit(t: Tables) -> DataFrame:
    """Keys that must be unique but repeat, with row and distinct-value counts."""
    def count_values(c):
        return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))

    o = (t.setting_overrides.groupBy(*KEY)
         .agg(F.count(F.lit(1)).alias("n_rows"), count_values("setting_value").alias("n_values"))
         .select(F.lit("override").alias("kind"),
                 F.concat_ws("|", F.col("level").cast("string"), F.col("entity_id").cast("string"),
                             F.coalesce(F.col("procedure_id").cast("string"), F.lit("")),
                             F.col("setting_id").cast("string")).alias("key_text"),
                 "n_rows", "n_values"))
    tiers = (t.plan_tiers.filter(F.col("is_active")).groupBy("plan_id", "tier_number")
             .agg(F.count(F.lit(1)).alias("n_rows"), count_values("tier_id").alias("n_values"))
             .select(F.lit("tier").alias("kind"),
                     F.concat_ws("|", F.col("plan_id").cast("string"),
                                 F.col("tier_number").cast("string")).alias("key_text"),
                     "n_rows", "n_values"))
    amounts = (t.tier_amounts.filter(F.col("is_active")).groupBy("tier_id", "procedure_id")
               .agg(F.count(F.lit(1)).alias("n_rows"), count_values("amount").alias("n_values"))
               .select(F.lit("amount").alias("kind"),
                       F.concat_ws("|", F.col("tier_id").cast("string"),
                                   F.col("procedure_id").cast("string")).alias("key_text"),
                       "n_rows", "n_values"))
    return (o.unionByName(tiers).unionByName(amounts).filter(F.col("n_rows") > 1)
            .select("kind", "key_text", F.col("n_rows").cast("bigint"),
                    F.col("n_values").cast("bigint")))


def orphan_overrides(t: Tables) -> DataFrame:
    """Distinct override keys pointing at unsupported levels, unknown or unimplemented
    settings, or missing or inactive entities (first problem wins)."""
    keys = t.setting_overrides.select(*KEY).distinct()
    cat = F.broadcast(t.setting_catalog.select("setting_id", F.col("is_implemented").alias("_impl")))
    clients = t.client_accounts.select(F.col("client_id").alias("_c"),
                                       F.col("is_active").alias("_c_active"))
    plans = (t.benefit_plans.join(t.client_accounts.select(
        "client_id", F.col("is_active").alias("_pc_active")), "client_id", "left")
        .select(F.col("plan_id").alias("_p"), F.col("is_active").alias("_p_active"),
                "_pc_active"))
    k = keys.join(cat, "setting_id", "left")
    k = k.join(clients, k["level"].isin(1, 5) & (k["entity_id"] == clients["_c"]), "left")
    k = k.join(plans, k["level"].isin(2, 6) & (k["entity_id"] == plans["_p"]), "left")
    client_lv = F.col("level").isin(1, 5)
    missing = (client_lv & F.col("_c").isNull()) | (~client_lv & F.col("_p").isNull())
    inactive = ((client_lv & ~F.col("_c_active"))
                | (~client_lv & (~F.col("_p_active") | ~F.coalesce("_pc_active", F.lit(False)))))
    problem = (F.when(~F.col("level").isin(list(SUPPORTED_LEVELS)), "unsupported level")
               .when(F.col("_impl").isNull(), "unknown setting")
               .when(~F.col("_impl"), "unimplemented setting")
               .when(missing, "missing entity")
               .when(inactive, "inactive entity"))
    return (k.select(*KEY, problem.alias("problem")).filter(F.col("problem").isNotNull()))


def stale_tier_amounts(t: Tables) -> DataFrame:
    """Amount rows no report reads, with the first reason."""
    tiers = t.plan_tiers.select("tier_id", "plan_id", F.col("is_active").alias("_t_active"))
    plans = t.benefit_plans.select("plan_id", "client_id", F.col("is_active").alias("_p_active"))
    clients = t.client_accounts.select("client_id", F.col("is_active").alias("_c_active"))
    a = (t.tier_amounts.select("amount_id", "tier_id", "is_active")
         .join(tiers, "tier_id", "left").join(plans, "plan_id", "left")
         .join(clients, "client_id", "left"))
    reason = (F.when(F.col("_t_active").isNull(), "missing tier")
              .when(~F.col("is_active"), "inactive amount")
              .when(~F.col("_t_active"), "inactive tier")
              .when(F.col("_p_active").isNull(), "missing plan")
              .when(~F.col("_p_active"), "inactive plan")
              .when(~F.coalesce("_c_active", F.lit(False)), "inactive client"))
    return a.select("amount_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _live_plan_ids(t: Tables) -> DataFrame:
    clients = t.client_accounts.filter(F.col("is_active")).select("client_id")
    return (t.benefit_plans.filter(F.col("is_active")).join(clients, "client_id", "left_semi")
            .select("plan_id"))


def plans_missing_active_tiers(t: Tables) -> DataFrame:
    """Live plans lacking an active tier 1, 2 or 3, with numbers held twice."""
    counts = (t.plan_tiers.filter(F.col("is_active") & F.col("tier_number").isin(TIER_NUMBERS))
              .groupBy("plan_id").agg(*[
                  F.count_if(F.col("tier_number") == n).alias(f"n{n}") for n in TIER_NUMBERS]))
    p = _live_plan_ids(t).join(counts, "plan_id", "left")
    missing = F.filter(F.array(*[F.when(F.coalesce(f"n{n}", F.lit(0)) == 0, F.lit(n))
                                 for n in TIER_NUMBERS]), lambda x: x.isNotNull())
    dup = F.filter(F.array(*[F.when(F.coalesce(f"n{n}", F.lit(0)) >= 2, F.lit(n))
                             for n in TIER_NUMBERS]), lambda x: x.isNotNull())
    return (p.select("plan_id", missing.alias("missing"), dup.alias("duplicated"))
            .filter(F.size("missing") > 0))


def plan_tier_amount_pivot(t: Tables) -> DataFrame:
    """Largest active amount per live plan, procedure and tier number 1-3."""
    tiers = (t.plan_tiers.filter(F.col("is_active") & F.col("tier_number").isin(TIER_NUMBERS))
             .join(_live_plan_ids(t), "plan_id", "left_semi")
             .select("tier_id", "plan_id", "tier_number"))
    a = (t.tier_amounts.filter(F.col("is_active")).select("tier_id", "procedure_id", "amount")
         .join(tiers, "tier_id"))
    return a.groupBy("plan_id", "procedure_id").agg(*[
        F.max(F.when(F.col("tier_number") == n, F.col("amount"))).alias(f"tier_{n}")
        for n in TIER_NUMBERS])


def reason_ticket_trail(t: Tables) -> DataFrame:
    """Tickets named in audit reasons, with how many override and amount rows mention each."""
    def split(df: DataFrame, source: str, key: list[str]) -> DataFrame:
        parts = (df.select(*key, F.explode(F.split("modified_reason", ";")).alias("p"))
                 .select(*key, F.trim("p").alias("ticket")).filter(F.col("ticket") != "")
                 .distinct())
        return (parts.groupBy("ticket").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(source).alias("source"), "ticket", "n_rows"))
    o = t.setting_overrides.withColumn("_row", F.monotonically_increasing_id())
    return split(o, "override", ["_row"]).unionByName(
        split(t.tier_amounts, "amount", ["amount_id"]))


def append_modified_reason(t: Tables, ticket: str | None) -> DataFrame:
    """Each amount's reason after appending the ticket."""
    return t.tier_amounts.select(
        "amount_id", append_reason(F.col("modified_reason"), F.lit(ticket).cast("string"))
        .alias("reason_new"))


def redundant_overrides(t: Tables) -> DataFrame:
    """Resolved overrides equal (ignoring case and trailing spaces) to what the rest of
    their chain would give without them."""
    res = (resolve_overrides(t.setting_overrides)
           .filter(F.col("level").isin(list(SUPPORTED_LEVELS))
                   & F.col("setting_id").isin(list(CONFIG_SETTINGS))
                   & F.col("setting_value").isNotNull()
                   & (F.col("level").isin(5, 6) == F.col("procedure_id").isNotNull())))
    scopes = res.select("level", "entity_id", "procedure_id").distinct()
    wide = chain_values(with_owners(scopes, t), t, skip_own=True)
    long = to_long(wide, ["level", "entity_id", "procedure_id"]).select(
        *[F.col(c).alias(f"_i_{c}") for c in KEY], F.col("value_effective").alias("inherited"))
    cond = ((res["level"] == long["_i_level"]) & (res["entity_id"] == long["_i_entity_id"])
            & res["procedure_id"].eqNullSafe(long["_i_procedure_id"])
            & (res["setting_id"] == long["_i_setting_id"]))
    return (res.join(long, cond)
            .filter(norm("setting_value") == norm("inherited"))
            .select(*KEY, "setting_value", "inherited"))


def header_ticket(t: Tables, build_id: int) -> str | None:
    rows = headers(t.change_builds).filter(F.col("build_id") == build_id).select(
        "ticket").collect()
    return rows[0]["ticket"] if rows else None
