"""Plan tiers and tier amounts.

A plan has tiers numbered 1-3 with retired inactive copies; an amount belongs
to a tier and a procedure and is never inherited. Reads always go through the
active flags. Where the data repeats what should be unique, the smallest
active tier id and the largest active amount win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.catalog import TIER_NUMBER
from strata.sources import Tables

TIER_NUMBERS = sorted(TIER_NUMBER.values())


def active_tier_ids(t: Tables) -> DataFrame:
    """The active tier of each (plan_id, tier_number): smallest tier_id if several."""
    return (t.plan_tiers.filter(F.col("is_active"))
            .groupBy("plan_id", "tier_number").agg(F.min("tier_id").alias("tier_id")))


def live_amounts(t: Tables) -> DataFrame:
    """Active amounts on active tiers: (plan_id, procedure_id, tier_number, tier_id, amount)."""
    tiers = t.plan_tiers.filter(F.col("is_active")).select("tier_id", "plan_id", "tier_number")
    return (t.tier_amounts.filter(F.col("is_active"))
            .select("tier_id", "procedure_id", "amount")
            .join(tiers, "tier_id"))


def tier_pivot(t: Tables) -> DataFrame:
    """One row per (plan_id, procedure_id) holding any live amount.

    tier_1..tier_3 are the largest amounts on active tiers of that number; the
    pivot is written as conditional maxima in one hash aggregation, partial
    on the map side.
    """
    aggs = [F.max(F.when(F.col("tier_number") == n, F.col("amount"))).alias(f"tier_{n}")
            for n in TIER_NUMBERS]
    return live_amounts(t).groupBy("plan_id", "procedure_id").agg(*aggs)


def of_plans(plans: DataFrame, t: Tables) -> Tables:
    """The tables with only the tiers, and amounts on active tiers, of some plans (plan_id).

    What it takes to group them in memory then depends on the plans and not on the whole tables.
    """
    tiers = t.plan_tiers.join(plans.distinct(), "plan_id", "left_semi")
    active = tiers.filter(F.col("is_active")).select("tier_id")
    return t.replace(plan_tiers=tiers,
                     tier_amounts=t.tier_amounts.join(active, "tier_id", "left_semi"))


def amount_on_active_tier(keys: DataFrame, t: Tables, tier_number: str = "tier_number",
                          plan: str = "entity_id", proc: str = "procedure_id") -> DataFrame:
    """Adds tier_id (the plan's active tier of that number) and amount_live.

    amount_live is the largest active amount for that tier and procedure, or null.
    """
    near = of_plans(keys.select(F.col(plan).alias("plan_id")), t)
    tiers = active_tier_ids(near).select(F.col("plan_id").alias("_plan"),
                                         F.col("tier_number").alias("_tn"), "tier_id")
    amounts = (near.tier_amounts.filter(F.col("is_active"))
               .groupBy("tier_id", "procedure_id").agg(F.max("amount").alias("amount_live"))
               .select(F.col("tier_id").alias("_tier"), F.col("procedure_id").alias("_proc"),
                       "amount_live"))
    with_tier = keys.join(tiers, (keys[plan] == tiers["_plan"]) & (keys[tier_number] == tiers["_tn"]),
                          "left").drop("_plan", "_tn")
    return (with_tier.join(amounts, (with_tier["tier_id"] == amounts["_tier"])
                           & (with_tier[proc] == amounts["_proc"]), "left")
            .drop("_tier", "_proc"))
