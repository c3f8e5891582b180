"""Import sheets: loading, header check, row counts and the fourteen row rules.

A sheet arrives as all-text rows. A row is kept when its modify type is not
null. Rows loaded twice are identical, so every per-row result is de-duplicated
on its own narrow output. Rules are Column predicates; an unknown outcome fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import int_value, is_int_text, is_num_text, norm
from strata.operators.catalog import HIERARCHY_LEVELS
from strata.operators.numbering import number_within
from strata.session import cut
from strata.sources import SHEET_TEXT_COLUMNS, Tables

# The sixteen required sheet headers, in template order.
REQUIRED_COLUMNS = [
    "Hierarchy", "Client Name", "Plan Name", "Treatment Code", "Treatment Category",
    "Treatment Name", "Note", "DI Savings", "DI Max Incentive", "DI Min Incentive",
    "Static Tier 1", "Static Tier 2", "Static Tier 3", "Incentive Type", "Modify Type",
    "Ticket",
]

# Error labels of rules v01..v14, in rule order.
RULE_LABELS = [
    "Client", "Plan", "Treatment", "Hierarchy", "Modify Type", "Incentive Type", "Ticket",
    "DI Savings", "DI Max Incentive", "DI Min Incentive", "Static Tier 1", "Static Tier 2",
    "Static Tier 3", "Incentive Type Parameters",
]
RULES = [f"v{i:02d}" for i in range(1, len(RULE_LABELS) + 1)]

MODIFY_TYPES = ["update", "insert", "delete"]
INCENTIVE_TYPES = ["dynamic", "static", "cto"]


def kept_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows with a modify type.

    Lines loaded twice are identical copies, so repeats are not removed here,
    where every wide text column would be shuffled: each per-row result is
    de-duplicated at the end on its narrow output instead.
    """
    return sheet_rows.filter(F.col("modify_type").isNotNull())


def load_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Every row, numbered 1..n per sheet by (line_no, then all columns)."""
    order = [F.col("line_no").asc_nulls_last()] + [F.col(c).asc() for c in SHEET_TEXT_COLUMNS]
    numbered = number_within(sheet_rows, ["sheet_id"], order, "row_number")
    return numbered.select("sheet_id", "line_no", "row_number", *SHEET_TEXT_COLUMNS)


def check_sheet_columns(uploads: DataFrame) -> DataFrame:
    """Each sheet's header names labelled match, missing or extra."""
    header = (uploads.select("sheet_id", F.posexplode("column_names").alias("pos", "name"))
              .filter(F.col("name").isNotNull())
              .withColumn("key", norm("name"))
              .groupBy("sheet_id", "key").agg(F.min_by("name", "pos").alias("given")))
    required = F.array(*[F.struct(F.lit(c.lower()).alias("key"), F.lit(c).alias("spelling"))
                         for c in REQUIRED_COLUMNS])
    wanted = (uploads.select("sheet_id", F.explode(required).alias("r"))
              .select("sheet_id", "r.key", "r.spelling"))
    both = header.join(wanted, ["sheet_id", "key"], "full_outer")
    status = (F.when(F.col("given").isNotNull() & F.col("spelling").isNotNull(), "match")
              .when(F.col("spelling").isNotNull(), "missing").otherwise("extra"))
    return both.select("sheet_id", F.coalesce("spelling", "given").alias("column_name"),
                       status.alias("status"))


def column_status_counts(checks: DataFrame) -> DataFrame:
    """Per sheet: how many header names match, are missing or are extra."""
    return checks.groupBy("sheet_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("match", "missing", "extra")])


def sheets_with_all_columns(uploads: DataFrame) -> DataFrame:
    """sheet_id of uploads whose header holds every required column."""
    missing = check_sheet_columns(uploads).filter(F.col("status") == "missing")
    return uploads.select("sheet_id").join(missing, "sheet_id", "left_anti")


def sheet_row_counts(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet: total rows, empty rows (null modify type) and kept rows."""
    return (sheet_rows.groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("modify_type").isNull()).alias("empty_rows"))
            .withColumn("kept_rows", F.col("total_rows") - F.col("empty_rows")))


def duplicate_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """(sheet_id, line_no) of rows occurring more than once, with the number of copies."""
    cols = ["sheet_id", "line_no", *SHEET_TEXT_COLUMNS]
    return (sheet_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select("sheet_id", "line_no", "copies"))


def _name_lookups(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    clients = t.client_accounts.filter(F.col("is_active"))
    client_names = clients.select(norm("client_name").alias("_cn")).distinct()
    plan_pairs = (t.benefit_plans.filter(F.col("is_active")).select("client_id", "plan_name")
                  .join(clients.select("client_id", "client_name"), "client_id")
                  .select(norm("client_name").alias("_pc"), norm("plan_name").alias("_pp"))
                  .distinct())
    codes = (t.treatment_catalog.select(F.lower(F.trim("treatment_code")).alias("_tc"))
             .distinct())
    # Written tables as join inputs let Spark split a name that many rows share.
    return cut(client_names), cut(plan_pairs), codes


def _rules(level: Column, has_client: Column, has_plan: Column, has_code: Column) -> list[Column]:
    hier_ok = level.isNotNull()
    plan_level = level.isin(2, 6)
    client_level = level.isin(1, 5)
    treat_level = level.isin(5, 6)
    other_level = level.isin(1, 2)
    itype = norm("incentive_type")
    sav, mx, mn = F.col("di_savings"), F.col("di_max_incentive"), F.col("di_min_incentive")
    t1, t2, t3 = F.col("static_tier_1"), F.col("static_tier_2"), F.col("static_tier_3")
    dis, tiers = [sav, mx, mn], [t1, t2, t3]

    def int_between(c: Column, low: int, high: int | None) -> Column:
        v = int_value(c)
        ok = v >= low if high is None else v.between(low, high)
        return c.isNull() | (is_int_text(c) & ok)

    def tier_ok(c: Column) -> Column:
        # The sign is tested before rounding, which would turn -0.004 into 0.
        return c.isNull() | (is_num_text(c) & (F.trim(c).try_cast("double") >= 0))

    def all_null(cs: list[Column]) -> Column:
        out = F.lit(True)
        for c in cs:
            out = out & c.isNull()
        return out

    cto = (itype == "cto") & all_null(dis + tiers)
    dynamic = ((itype == "dynamic") & is_int_text(sav) & is_int_text(mx) & is_int_text(mn)
               & (int_value(mx) > int_value(mn)) & all_null(tiers))
    static = ((itype == "static") & all_null(dis) & is_num_text(t1)
              & (is_num_text(t2) | t2.isNull()) & (is_num_text(t3) | t3.isNull()))
    rules = [
        F.col("client_name").isNotNull() & has_client,
        (plan_level & F.col("plan_name").isNotNull() & has_plan)
        | (client_level & F.col("plan_name").isNull()),
        (treat_level & F.col("treatment_code").isNotNull() & has_code)
        | (other_level & F.col("treatment_code").isNull()),
        hier_ok,
        norm("modify_type").isin(MODIFY_TYPES),
        itype.isin(INCENTIVE_TYPES),
        F.col("ticket").isNotNull(),
        int_between(sav, 0, 100),
        int_between(mx, 0, None),
        int_between(mn, 0, None),
        tier_ok(t1),
        tier_ok(t2),
        tier_ok(t3),
        ~itype.isin(INCENTIVE_TYPES) | cto | dynamic | static,
    ]
    return [F.coalesce(r, F.lit(False)) for r in rules]


def hierarchy_level(c: Column | str = "hierarchy") -> Column:
    """Level of a sheet hierarchy label, or null when it is not one of the four."""
    key = norm(c)
    expr = F.lit(None).cast("int")
    for label, level in HIERARCHY_LEVELS.items():
        expr = F.when(key == label, F.lit(level)).otherwise(expr)
    return expr


def flag_rows(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds v01..v14 (true when the row passes) to distinct kept rows."""
    client_names, plan_pairs, codes = _name_lookups(t)
    df = rows.withColumn("_level", hierarchy_level())
    df = df.join(client_names.withColumn("_hc", F.lit(True)),
                 norm(df["client_name"]) == client_names["_cn"], "left")
    df = df.join(plan_pairs.withColumn("_hp", F.lit(True)),
                 (norm(df["client_name"]) == plan_pairs["_pc"])
                 & (norm(df["plan_name"]) == plan_pairs["_pp"]), "left")
    df = df.join(codes.withColumn("_ht", F.lit(True)),
                 F.lower(F.trim(df["treatment_code"])) == codes["_tc"], "left")
    rules = _rules(F.col("_level"), F.col("_hc").isNotNull(), F.col("_hp").isNotNull(),
                   F.col("_ht").isNotNull())
    return (df.select(*rows.columns, *[r.alias(n) for r, n in zip(rules, RULES)]))


def sheet_row_flags(t: Tables) -> DataFrame:
    """The fourteen pass/fail flags of every distinct kept sheet row."""
    return flag_rows(kept_rows(t.sheet_rows), t).select("sheet_id", "line_no", *RULES).distinct()


def error_report(flags: DataFrame) -> DataFrame:
    """One (sheet_id, line_no, error_type) per failed rule."""
    stack = ", ".join(f"'{label}', {rule}" for label, rule in zip(RULE_LABELS, RULES))
    return (flags.selectExpr("sheet_id", "line_no",
                             f"stack({len(RULES)}, {stack}) as (error_type, passed)")
            .filter(~F.col("passed")).select("sheet_id", "line_no", "error_type").distinct())


def sheet_error_report(t: Tables) -> DataFrame:
    """Failed rules of every kept sheet row, ordered for a reviewer."""
    return error_report(sheet_row_flags(t)).orderBy("sheet_id", "line_no", "error_type")


def validation_errors(t: Tables) -> DataFrame:
    """Row errors of uploaded sheets that hold every required column."""
    ok = sheets_with_all_columns(t.sheet_uploads)
    rows = kept_rows(t.sheet_rows).join(ok, "sheet_id", "left_semi")
    return error_report(flag_rows(rows, t).select("sheet_id", "line_no", *RULES))


def failing_rows(flags: DataFrame) -> Column:
    """True when any rule fails."""
    out = F.lit(False)
    for r in RULES:
        out = out | ~F.col(r)
    return out


def sheet_ticket_summary(t: Tables) -> DataFrame:
    """Per trimmed ticket: sheets, kept rows and failing rows submitted."""
    flags = flag_rows(kept_rows(t.sheet_rows), t)
    rows = flags.select("sheet_id", "line_no", F.trim("ticket").alias("ticket"),
                        failing_rows(flags).alias("_fail")).distinct()
    return (rows.groupBy("ticket")
            .agg(F.countDistinct("sheet_id").alias("n_sheets"),
                 F.count(F.lit(1)).alias("kept_rows"),
                 F.count_if("_fail").alias("failing_rows")))
