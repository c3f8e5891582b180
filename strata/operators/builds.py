"""The build ledger: headers (change_builds) and their change rows (build_changes).

A build is a stored change set: one row per scope and setting with the new
value, the stored value it replaces and the inherited value at build time.
A build is new, deployed, or rolled back (not deployed, both dates set).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import procedure_key
from strata.operators.catalog import CONFIG_SETTINGS, OPERATION_IDS, level_name
from strata.operators.numbering import number_within
from strata.sources import SCHEMAS, Tables

HEADER_COLUMNS = SCHEMAS["change_builds"].fieldNames()
DETAIL_COLUMNS = SCHEMAS["build_changes"].fieldNames()


def operation_of(new: Column, old: Column) -> Column:
    """delete when the new value is null, insert when the old one is, else update."""
    return F.when(new.isNull(), "delete").when(old.isNull(), "insert").otherwise("update")


def operation_id_of(op: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, oid in OPERATION_IDS.items():
        out = F.when(op == name, F.lit(oid)).otherwise(out)
    return out


def headers(builds: DataFrame) -> DataFrame:
    """One header per build_id: the latest logged copy when a header repeats."""
    cols = [c for c in HEADER_COLUMNS if c not in ("build_id", "date_added")]
    w = builds.groupBy("build_id").agg(
        F.max(F.struct("date_added", *cols)).alias("h"), F.count(F.lit(1)).alias("n_headers"))
    return w.select("build_id", *[F.col(f"h.{c}") for c in cols], "h.date_added", "n_headers")


def classify_change_operations(changes: DataFrame) -> DataFrame:
    op = operation_of(F.col("value_new"), F.col("value_old"))
    return changes.select("detail_id", op.alias("operation"),
                          F.coalesce(operation_id_of(op) == F.col("operation_id"),
                                     F.lit(False)).alias("matches_stored"))


def detail_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("build_id").agg(
        F.count_if(F.col("operation_id") == 2).alias("inserts"),
        F.count_if(F.col("operation_id") == 1).alias("updates"),
        F.count_if(F.col("operation_id") == 3).alias("deletes"),
        F.count(F.lit(1)).alias("total"))


def build_operation_counts(t: Tables) -> DataFrame:
    ids = t.change_builds.select("build_id").distinct()
    counts = detail_counts(t.build_changes)
    return (ids.join(counts, "build_id", "left")
            .select("build_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("inserts", "updates", "deletes", "total")]))


def pending_builds(t: Tables) -> DataFrame:
    h = headers(t.change_builds).filter(~F.col("is_deployed"))
    n = t.build_changes.groupBy("build_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (h.join(n, "build_id", "left")
            .select("build_id", "build_name",
                    F.when(F.col("date_last_rolled_back").isNotNull(), "rolled back")
                    .otherwise("new").alias("state"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "date_added"))


def pending_build_conflicts(t: Tables) -> DataFrame:
    """Pairs of undeployed builds that change the same keys: how many, and how many differently.

    Keys changed by the same builds, with the same ones agreeing, are merged before pairs are made,
    so a set of builds that share many keys is expanded once. Of a key that a build repeats, the row
    with the largest detail_id counts.
    """
    key = ["level", "entity_id", "procedure_id", "setting_id"]
    pending = headers(t.change_builds).filter(~F.col("is_deployed")).select("build_id")
    held = (t.build_changes.join(pending, "build_id", "left_semi").groupBy(*key, "build_id")
            .agg(F.max(F.struct("detail_id", "value_new")).alias("last"))
            .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
                "build_id", F.coalesce(F.concat(F.lit("="), "last.value_new"), F.lit(""))
                .alias("value")))).alias("builds"))
            .filter(F.size("builds") > 1))
    # Values only matter by which builds agree: each is replaced by the first place that has it.
    alike = F.transform("builds", lambda b: F.struct(
        b["build_id"].alias("build"), F.array_position("builds.value", b["value"]).alias("like")))
    merged = held.groupBy(alike.alias("builds")).agg(F.count(F.lit(1)).alias("n"))
    pairs = (merged.select("n", "builds", F.posexplode("builds").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("builds", F.col("at") + 2, F.size("builds")))
                     .alias("b")))
    differ = F.when(F.col("a.like") != F.col("b.like"), F.col("n")).otherwise(0)
    return pairs.groupBy(F.col("a.build").alias("build_a"), F.col("b.build").alias("build_b")).agg(
        F.sum("n").alias("n_keys"), F.sum(differ).cast("bigint").alias("n_differ"))


def build_ledger_consistency(t: Tables) -> DataFrame:
    h = headers(t.change_builds)
    n = t.build_changes.groupBy("build_id").agg(F.count(F.lit(1)).alias("n_rows"))
    both = h.join(n, "build_id", "full_outer")
    dep, rb = F.col("date_last_deployed"), F.col("date_last_rolled_back")
    problem = (F.when(F.col("n_headers").isNull(), "orphan detail")
               .when(F.col("n_headers") > 1, "repeated header")
               .when(F.col("is_deployed") & dep.isNull(), "deployed without date")
               .when(rb.isNotNull() & (dep.isNull() | (rb < dep)), "rolled back before deploy")
               .when(F.col("is_deployed") & rb.isNotNull() & (rb > dep),
                     "deployed flag after rollback")
               .when(F.col("n_rows").isNull(), "empty build"))
    return both.select("build_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def scope_change_history(t: Tables) -> DataFrame:
    """Every change of a deployed build, numbered per key in time order.

    The window is per key, so its size is bounded by the builds touching one key.
    """
    h = headers(t.change_builds).filter(F.col("date_last_deployed").isNotNull()).select(
        "build_id", F.col("date_last_deployed").alias("at"))
    d = t.build_changes.join(h, "build_id")
    w = Window.partitionBy("level", "entity_id", "procedure_id", "setting_id").orderBy(
        "at", "build_id", "detail_id")
    return d.select("level", "entity_id", "procedure_id", "setting_id",
                    F.row_number().over(w).cast("int").alias("change_no"), "build_id", "at",
                    "value_old", "value_new")


def catalog_codes(t: Tables) -> DataFrame:
    """Per procedure key, the smallest trimmed catalog code."""
    return (t.treatment_catalog
            .select(procedure_key("treatment_code").alias("_pk"),
                    F.trim("treatment_code").alias("treatment_code"))
            .filter(F.col("_pk").isNotNull())
            .groupBy("_pk").agg(F.min("treatment_code").alias("treatment_code")))


def with_external_ids(detail: DataFrame, t: Tables) -> DataFrame:
    """Adds external_client_id: of the entity at levels 1 and 5, of the plan's client at 2 and 6."""
    plans = t.benefit_plans.select(F.col("plan_id").alias("_plan"), F.col("client_id").alias("_pc"))
    clients = t.client_accounts.select(F.col("client_id").alias("_cid"),
                                       F.col("external_client_id"))
    d = detail.join(plans, (detail["entity_id"] == plans["_plan"])
                    & detail["level"].isin(2, 6), "left")
    owner = F.when(F.col("level").isin(2, 6), F.col("_pc")).when(
        F.col("level").isin(1, 5), F.col("entity_id"))
    d = d.withColumn("_owner", owner)
    return d.join(clients, d["_owner"] == clients["_cid"], "left").drop("_plan", "_pc", "_owner",
                                                                        "_cid")


def build_detail(t: Tables, build_id: int) -> DataFrame:
    """One build's change rows with setting, group, ticket, external id and treatment code."""
    d = t.build_changes.filter(F.col("build_id") == build_id)
    cat = F.broadcast(t.setting_catalog.select("setting_id", "setting_name", "setting_group"))
    tick = headers(t.change_builds).filter(F.col("build_id") == build_id).select(
        "build_id", "ticket")
    codes = catalog_codes(t)
    d = d.join(cat, "setting_id", "left").join(tick, "build_id", "left")
    d = d.join(codes, d["procedure_id"] == codes["_pk"], "left").drop("_pk")
    return with_external_ids(d, t)


def build_detail_view(t: Tables, build_id: int) -> DataFrame:
    return build_detail(t, build_id).select(
        "detail_id", "level", "entity_id", "procedure_id", "setting_name", "setting_group",
        "value_new", "value_old", "ticket", "external_client_id", "treatment_code")


def setting_upsert_feed(t: Tables, build_id: int) -> DataFrame:
    """Configuration changes of a build, numbered within (level, entity) for the upsert."""
    d = build_detail(t, build_id).filter(F.col("setting_id").isin(list(CONFIG_SETTINGS)))
    target = (F.when(F.col("level").isin(1, 5), F.col("external_client_id"))
              .when(F.col("level").isin(2, 6), F.col("entity_id").cast("string")))
    w = Window.partitionBy("level", "entity_id").orderBy(
        F.col("treatment_code").asc_nulls_first(), "setting_group", "setting_name", "detail_id")
    return d.select("level", "entity_id", F.row_number().over(w).cast("int").alias("seq"),
                    target.alias("target_id"), "treatment_code", "setting_name",
                    F.col("value_new").alias("value"), "ticket")


def build_summary_counts(t: Tables, build_id: int) -> DataFrame:
    """A build's rows counted by level, entity and treatment (every code sharing the key)."""
    d = t.build_changes.filter(F.col("build_id") == build_id)
    cat = t.treatment_catalog.select(procedure_key("treatment_code").alias("_pk"),
                                     "category_code", "treatment_code", "treatment_name")
    d = d.join(cat, d["procedure_id"] == cat["_pk"], "left")
    return (d.groupBy(level_name().alias("level_name"), "entity_id", "entity_name",
                      "category_code", "treatment_code", "treatment_name")
            .agg(F.count(F.lit(1)).alias("count")))


def create_build(t: Tables, changes: DataFrame, build_id: int | None, name: str | None,
                 ticket: str | None, import_type: str, environment: str, notes: str | None,
                 actor: str, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The header row and the detail rows of a new undeployed build.

    `changes` holds level, entity_id, procedure_id, setting_id, value_new,
    value_old_stored, value_old_effective and optionally entity_name. Both old
    values are needed: an exact rollback restores the stored one, a pinned
    rollback the inherited one. The operation is classified against the stored.
    Detail ids continue after the ledger's largest.
    """
    spark = changes.sparkSession
    if build_id is None:
        build_id = next_build_id(t)
    label = name if name and name.strip() else f"Build {build_id}"
    header = spark.createDataFrame(
        [(build_id, label, False, None, None, ticket, import_type, environment, notes, at, actor)],
        SCHEMAS["change_builds"])
    name_col = (F.col("entity_name") if "entity_name" in changes.columns
                else F.lit(None).cast("string"))
    base = max_id(t.build_changes, "detail_id")
    numbered = number_within(
        changes.withColumn("_g", F.lit(1)), ["_g"],
        [F.col(c).asc_nulls_first() for c in ("level", "entity_id", "procedure_id", "setting_id",
                                              "value_new")], "_n")
    op = operation_of(F.col("value_new"), F.col("value_old_stored"))
    detail = numbered.select(
        (F.lit(base) + F.col("_n")).cast("bigint").alias("detail_id"),
        F.lit(build_id).cast("bigint").alias("build_id"), F.col("level").cast("int"),
        F.col("entity_id").cast("bigint"), name_col.alias("entity_name"),
        F.col("procedure_id").cast("bigint"), F.col("setting_id").cast("int"), "value_new",
        F.col("value_old_stored").alias("value_old"), "value_old_effective",
        operation_id_of(op).alias("operation_id"))
    return header, detail


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table (one scalar action)."""
    row = df.agg(F.max(col).alias("m")).collect()[0]
    return int(row["m"] or 0)


def next_build_id(t: Tables) -> int:
    return max_id(t.change_builds, "build_id") + 1
