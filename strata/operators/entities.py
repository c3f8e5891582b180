"""Entity and procedure resolution for sheet rows and the treatment catalog.

Names match ignoring case and trailing spaces, among active clients and the
active plans of the named client. A name that matches several entities is
ambiguous and resolves to nothing. A treatment code's procedure key is the
trimmed code, with a leading 9 for five characters, read as an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import norm, procedure_key
from strata.operators.sheets import hierarchy_level, kept_rows
from strata.sources import Tables


def client_name_index(t: Tables) -> DataFrame:
    """Per normalised active client name: how many clients carry it, and the one if single."""
    return (t.client_accounts.filter(F.col("is_active"))
            .groupBy(norm("client_name").alias("name_norm"))
            .agg(F.count(F.lit(1)).alias("n_clients"),
                 F.min("client_id").alias("client_id"),
                 F.min("client_name").alias("client_name")))


def named_clients(rows: DataFrame, t: Tables) -> DataFrame:
    """The clients that sheet rows name, with all others of the same name."""
    names = rows.select(norm("client_name").alias("_name")).distinct()
    return t.client_accounts.join(names, norm(t.client_accounts["client_name"]) == names["_name"],
                                  "left_semi")


def plan_name_index(t: Tables) -> DataFrame:
    """Per (active client, normalised plan name): how many active plans carry it."""
    clients = t.client_accounts.filter(F.col("is_active")).select("client_id")
    return (t.benefit_plans.filter(F.col("is_active"))
            .join(clients, "client_id", "left_semi")
            .groupBy("client_id", norm("plan_name").alias("plan_norm"))
            .agg(F.count(F.lit(1)).alias("n_plans"),
                 F.min("plan_id").alias("plan_id"),
                 F.min("plan_name").alias("plan_name")))


def ambiguous_entity_names(t: Tables) -> DataFrame:
    """Client names, and plan names within a client, shared by several active entities."""
    clients = (client_name_index(t).filter(F.col("n_clients") >= 2)
               .select(F.lit("client").alias("kind"), F.lit(None).cast("bigint").alias("client_id"),
                       "name_norm", F.col("n_clients").alias("n_entities")))
    plans = (plan_name_index(t).filter(F.col("n_plans") >= 2)
             .select(F.lit("plan").alias("kind"), "client_id",
                     F.col("plan_norm").alias("name_norm"), F.col("n_plans").alias("n_entities")))
    return clients.unionByName(plans)


def resolve_rows(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds level, entity_id, entity_name, procedure_id, entity_status and status.

    entity_status covers the client and plan alone: 'ok', 'unresolved' (no
    supported level or no active match) or 'ambiguous'. status also requires
    a procedure key at treatment levels. Ids are null unless status is 'ok'.
    """
    cidx = client_name_index(t).select(
        F.col("name_norm").alias("_cn"), F.col("n_clients").alias("_nc"),
        F.col("client_id").alias("_cid"), F.col("client_name").alias("_cname"))
    pidx = plan_name_index(t).select(
        F.col("client_id").alias("_pcid"), F.col("plan_norm").alias("_pn"),
        F.col("n_plans").alias("_np"), F.col("plan_id").alias("_pid"),
        F.col("plan_name").alias("_pname"))
    df = rows.withColumn("level", hierarchy_level())
    df = df.join(cidx, norm(df["client_name"]) == cidx["_cn"], "left")
    single = F.col("_nc") == 1
    df = df.join(pidx, single & (df["_cid"] == pidx["_pcid"])
                 & (norm(df["plan_name"]) == pidx["_pn"]), "left")
    plan_level = F.col("level").isin(2, 6)
    entity_status = (
        F.when(F.col("level").isNull() | F.col("_nc").isNull(), "unresolved")
        .when(F.col("_nc") > 1, "ambiguous")
        .when(plan_level & F.col("_np").isNull(), "unresolved")
        .when(plan_level & (F.col("_np") > 1), "ambiguous")
        .otherwise("ok"))
    key = procedure_key("treatment_code")
    treat = F.col("level").isin(5, 6)
    df = df.withColumn("entity_status", entity_status).withColumn("_key", key)
    status = (F.when(F.col("entity_status") != "ok", F.col("entity_status"))
              .when(treat & F.col("_key").isNull(), "unresolved").otherwise("ok"))
    ok = status == "ok"
    return (df.withColumn("status", status)
            .withColumn("entity_id", F.when(ok, F.when(plan_level, F.col("_pid"))
                                            .otherwise(F.col("_cid"))))
            .withColumn("entity_name", F.when(ok, F.when(plan_level, F.col("_pname"))
                                              .otherwise(F.col("_cname"))))
            .withColumn("procedure_id", F.when(ok & treat, F.col("_key")))
            .drop("_cn", "_nc", "_cid", "_cname", "_pcid", "_pn", "_np", "_pid", "_pname",
                  "_key"))


def resolve_sheet_entities(t: Tables) -> DataFrame:
    """Level, entity and procedure of every distinct kept sheet row."""
    return (resolve_rows(kept_rows(t.sheet_rows), t)
            .select("sheet_id", "line_no", "level", "entity_id", "entity_name",
                    "procedure_id", "status").distinct())


def treatment_procedure_keys(t: Tables) -> DataFrame:
    """Every catalog row with its trimmed code, procedure key and key status."""
    cat = t.treatment_catalog.select("treatment_code",
                                     F.trim("treatment_code").alias("code_trimmed"),
                                     procedure_key("treatment_code").alias("procedure_id"))
    shared = (cat.filter(F.col("procedure_id").isNotNull())
              .groupBy("procedure_id").agg(F.countDistinct("code_trimmed").alias("_codes"))
              .filter(F.col("_codes") > 1).select("procedure_id", F.lit(True).alias("_shared")))
    status = (F.when(F.col("procedure_id").isNull(), "no key")
              .when(F.col("_shared"), "collision").otherwise("ok"))
    return (cat.join(shared, "procedure_id", "left")
            .select("treatment_code", "code_trimmed", "procedure_id", status.alias("status")))


def shared_procedure_keys(t: Tables) -> DataFrame:
    """Procedure keys claimed by two or more distinct trimmed catalog codes, with the codes."""
    cat = t.treatment_catalog.select(F.trim("treatment_code").alias("code"),
                                     procedure_key("treatment_code").alias("procedure_id"))
    return (cat.filter(F.col("procedure_id").isNotNull())
            .groupBy("procedure_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
            .filter(F.size("codes") > 1))


def procedure_key_collisions(t: Tables) -> DataFrame:
    """Shared procedure keys with the offers and distinct kept sheet rows using them."""
    shared = shared_procedure_keys(t)
    offers = (t.treatment_offers.select(procedure_key("treatment_code").alias("procedure_id"))
              .join(shared.select("procedure_id"), "procedure_id", "left_semi")
              .groupBy("procedure_id").agg(F.count(F.lit(1)).alias("n_offers")))
    sheet = (kept_rows(t.sheet_rows)
             .select("sheet_id", "line_no", procedure_key("treatment_code").alias("procedure_id"))
             .join(shared.select("procedure_id"), "procedure_id", "left_semi")
             .groupBy("procedure_id")
             .agg(F.countDistinct("sheet_id", "line_no").alias("n_sheet_rows")))
    return (shared.join(offers, "procedure_id", "left").join(sheet, "procedure_id", "left")
            .select("procedure_id", "codes",
                    F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"),
                    F.coalesce("n_sheet_rows", F.lit(0)).cast("bigint").alias("n_sheet_rows")))
