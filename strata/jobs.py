"""Runnable jobs over a folder of settings tables.

Each function takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns the job's result DataFrame. Jobs
that need parameters (a build, a sheet, a ticket, a time) choose them from
the tables in a documented, deterministic way; the operators they call take
the parameters explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit as _audit
from strata.operators import builds as _builds
from strata.operators import deploy as _deploy
from strata.operators import entities as _entities
from strata.operators import proposals as _proposals
from strata.operators import report as _report
from strata.operators import sheets as _sheets
from strata.operators import snapshots as _snapshots
from strata.operators import scopes as _scopes
from strata.operators.numbering import number_within
from strata.plans import deploy as _deploy_plan
from strata.plans import imports as _imports
from strata.plans import release as _release
from strata.plans import reporting as _reporting
from strata.plans import storage as _storage
from strata.plans import validation as _validation
from strata.session import work_dir
from strata.sources import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.at(spark, root)


# Effective-settings report and its views ----------------------------------

def active_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Every live scope at the four levels."""
    return _scopes.active_scopes(_t(spark, root))


def settings_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Typed effective settings and tier amounts per live scope."""
    return _report.settings_matrix(_t(spark, root))


def effective_settings_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report: settings, tiers and program type per live scope."""
    return _report.effective_settings_report(_t(spark, root))


def program_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live scopes per level and program type."""
    return _report.program_type_counts(_t(spark, root))


def inconsistent_program_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Program type 0 scopes with their client."""
    return _report.inconsistent_program_scopes(_t(spark, root))


def effective_settings_long(spark: SparkSession, root: str) -> DataFrame:
    """Effective value and source of each configuration setting per live scope."""
    return _report.effective_settings_long(_t(spark, root))


def inheritance_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of live scopes by the chain level their value comes from."""
    return _report.inheritance_source_counts(_t(spark, root))


def approx_scopes_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Live scopes per client, for capacity planning."""
    return _report.scopes_per_client(_t(spark, root))


# Sheets: loading, checks, validation ------------------------------------------

def load_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows read with the declared all-text schema and numbered per sheet."""
    return _sheets.load_sheet_rows(_t(spark, root).sheet_rows)


def check_sheet_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header names of every upload labelled match, missing or extra."""
    return _sheets.check_sheet_columns(_t(spark, root).sheet_uploads)


def sheet_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, empty and kept rows per sheet."""
    return _sheets.sheet_row_counts(_t(spark, root).sheet_rows)


def sheet_row_flags(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen validation flags of every kept row."""
    return _sheets.sheet_row_flags(_t(spark, root))


def sheet_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed rules of every kept row, ordered."""
    return _sheets.sheet_error_report(_t(spark, root))


def duplicate_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded more than once into a sheet."""
    return _sheets.duplicate_sheet_rows(_t(spark, root).sheet_rows)


def sheet_ticket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sheets, kept rows and failing rows per ticket."""
    return _sheets.sheet_ticket_summary(_t(spark, root))


def ambiguous_entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that identify several active clients, or plans within a client."""
    return _entities.ambiguous_entity_names(_t(spark, root))


def resolve_sheet_entities(spark: SparkSession, root: str) -> DataFrame:
    """Level, entity and procedure of every kept sheet row."""
    return _entities.resolve_sheet_entities(_t(spark, root))


def treatment_procedure_keys(spark: SparkSession, root: str) -> DataFrame:
    """Procedure key and key status of every catalog code."""
    return _entities.treatment_procedure_keys(_t(spark, root))


def procedure_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Procedure keys shared by several codes, with their use in offers and sheets."""
    return _entities.procedure_key_collisions(_t(spark, root))


def derive_sheet_settings(spark: SparkSession, root: str) -> DataFrame:
    """Eight proposed values per kept sheet row."""
    return _proposals.derive_sheet_settings(_t(spark, root))


def melt_sheet_settings(spark: SparkSession, root: str) -> DataFrame:
    """One proposed value per resolved row and setting."""
    return _proposals.melt_sheet_settings(_t(spark, root))


def conflicting_sheet_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys a sheet sets to different values."""
    return _proposals.conflicting_sheet_keys(_t(spark, root))


def quarantine_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected kept rows, with the reason; both are also written, by sheet."""
    return _imports.write_quarantine(_t(spark, root), work_dir(spark, "quarantine", fresh=True))


def stored_setting_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored value at exactly each proposed configuration key."""
    return _proposals.stored_setting_values(_t(spark, root))


def effective_setting_values(spark: SparkSession, root: str) -> DataFrame:
    """Inherited value and source level at each proposed configuration key."""
    return _proposals.effective_setting_values(_t(spark, root))


def current_tier_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Live amount on the active tier for each proposed tier key."""
    return _proposals.current_tier_amounts(_t(spark, root))


def diff_changes_stored(spark: SparkSession, root: str) -> DataFrame:
    """Proposals that differ from the stored value."""
    return _proposals.diff_changes_stored(_t(spark, root))


def diff_changes_effective(spark: SparkSession, root: str) -> DataFrame:
    """Proposals that differ from the inherited effective value."""
    return _proposals.diff_changes_effective(_t(spark, root))


# Ledger, deploy and rollback ---------------------------------------------------

# Actor and time stamped by the jobs below; the operators take them as arguments.
JOB_ACTOR = "strata"
JOB_TIME = dt.datetime(2027, 1, 1)


# Deploys since this moment make the release that rollback_release takes back.
RELEASE_START = dt.datetime(2026, 7, 1)


def release_ledger(spark: SparkSession, root: str) -> Tables:
    """The tables with the ledger of release builds (release_builds, release_changes)."""
    return _t(spark, root).repoint(change_builds=f"{root}/release_builds.parquet",
                                   build_changes=f"{root}/release_changes.parquet")


def largest_pending_build(t: Tables) -> int:
    """The undeployed build with the most change rows (smallest id on ties)."""
    pending = _builds.pending_builds(t).orderBy(F.desc("n_rows"), "build_id").limit(1).collect()
    return int(pending[0]["build_id"]) if pending else 0


def largest_build(t: Tables) -> int:
    """The build with the most change rows (smallest id on ties): the default subject
    of the single-build views."""
    row = (t.build_changes.groupBy("build_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "build_id").limit(1).collect())
    return int(row[0]["build_id"]) if row else 0


def first_pending_build(t: Tables) -> int:
    """The smallest build id that is not deployed."""
    row = (_builds.headers(t.change_builds).filter(~F.col("is_deployed"))
           .agg(F.min("build_id").alias("b")).collect())
    return int(row[0]["b"] or 0)


def last_deployed_build(t: Tables) -> int:
    """The deployed build with the latest deploy time (largest id on ties)."""
    row = (_builds.headers(t.change_builds).filter(F.col("is_deployed"))
           .orderBy(F.desc_nulls_last("date_last_deployed"), F.desc("build_id")).limit(1)
           .collect())
    return int(row[0]["build_id"]) if row else 0


def first_complete_sheet(t: Tables) -> tuple[int, str | None]:
    """The smallest sheet_id whose header holds every column, with its ticket
    (the upload's, else the smallest on its rows)."""
    ok = _sheets.sheets_with_all_columns(t.sheet_uploads)
    row = ok.agg(F.min("sheet_id").alias("s")).collect()
    sid = int(row[0]["s"] or 0)
    up = t.sheet_uploads.filter(F.col("sheet_id") == sid).select("ticket").collect()
    ticket = up[0]["ticket"] if up else None
    if ticket is None:
        r = (t.sheet_rows.filter(F.col("sheet_id") == sid).agg(F.min("ticket").alias("k"))
             .collect())
        ticket = r[0]["k"]
    return sid, ticket


def classify_change_operations(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update or delete of every change row, and whether the stored id agrees."""
    return _builds.classify_change_operations(_t(spark, root).build_changes)


def build_operation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete counts per build."""
    return _builds.build_operation_counts(_t(spark, root))


def pending_builds(spark: SparkSession, root: str) -> DataFrame:
    """Builds never deployed or rolled back, with size and age."""
    return _builds.pending_builds(_t(spark, root))


def pending_build_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of undeployed release builds that change the same keys."""
    return _builds.pending_build_conflicts(release_ledger(spark, root))


def rebase_pending_builds(spark: SparkSession, root: str) -> DataFrame:
    """Undeployed release builds brought up to date with the live values."""
    return _release.rebase_pending(release_ledger(spark, root), work_dir(
        spark, "rebase", fresh=True)).select(
        "detail_id", "build_id", "level", "entity_id", "procedure_id", "setting_id", "value_new",
        "value_old", "value_old_effective", "operation_id")


def build_ledger_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Headers whose flags and dates contradict each other or their detail."""
    return _builds.build_ledger_consistency(_t(spark, root))


def scope_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every deployed change per key in time order."""
    return _builds.scope_change_history(_t(spark, root))


def build_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """The largest build's change rows with names, ticket and external ids."""
    t = _t(spark, root)
    return _builds.build_detail_view(t, largest_build(t))


def setting_upsert_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ordered upsert feed of the largest build's configuration changes."""
    t = _t(spark, root)
    return _builds.setting_upsert_feed(t, largest_build(t))


def build_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """The largest build's rows counted by level, entity and treatment."""
    t = _t(spark, root)
    return _builds.build_summary_counts(t, largest_build(t))


def tier_amount_actions(spark: SparkSession, root: str) -> DataFrame:
    """Tier actions of the largest build."""
    t = _t(spark, root)
    d = t.build_changes.filter(F.col("build_id") == largest_build(t))
    return _deploy.tier_actions(d, t).select(
        "entity_id", "procedure_id", "setting_id", "tier_id", "amount_live", "amount_new",
        "action")


def apply_setting_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Next override table after the largest build's configuration changes."""
    t = _t(spark, root)
    b = largest_build(t)
    d = t.build_changes.filter(F.col("build_id") == b)
    nxt = _deploy.apply_settings(t.setting_overrides, d, _audit.header_ticket(t, b), JOB_ACTOR,
                                 JOB_TIME)
    return nxt.select("level", "entity_id", "procedure_id", "setting_id", "setting_value",
                      "modified_reason")


def apply_tier_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Next tier amounts after the largest build's tier actions."""
    t = _t(spark, root)
    b = largest_build(t)
    d = t.build_changes.filter(F.col("build_id") == b)
    nxt = _deploy.apply_amounts(t.tier_amounts, _deploy.tier_actions(d, t),
                                _audit.header_ticket(t, b), JOB_ACTOR, JOB_TIME)
    return nxt.select("tier_id", "procedure_id", "amount", "nominal_amount", "is_active",
                      "modified_reason")


def append_modified_reason(spark: SparkSession, root: str) -> DataFrame:
    """Amount reasons with the largest build's ticket appended."""
    t = _t(spark, root)
    return _audit.append_modified_reason(t, _audit.header_ticket(t, largest_build(t)))


def mark_build_status(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after marking the first pending build deployed."""
    t = _t(spark, root)
    return _deploy.mark_build(t.change_builds, first_pending_build(t), False, JOB_TIME).select(
        "build_id", "is_deployed", "date_last_deployed", "date_last_rolled_back")


def invert_build(spark: SparkSession, root: str) -> DataFrame:
    """Change rows undoing the largest build exactly."""
    t = _t(spark, root)
    d = t.build_changes.filter(F.col("build_id") == largest_build(t))
    return _deploy.invert_detail(d, "exact").select("detail_id", "value_new", "value_old",
                                                    "operation")


def detect_build_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drifted keys of the largest build."""
    t = _t(spark, root)
    return _deploy.detect_build_drift(t, largest_build(t))


def drift_audit_all_deployed(spark: SparkSession, root: str) -> DataFrame:
    """Drifted keys per deployed build."""
    return _deploy.drift_audit_all_deployed(_t(spark, root))


def _overrides_out(df: DataFrame) -> DataFrame:
    return df.select("level", "entity_id", "procedure_id", "setting_id", "setting_value")


def deploy_build(spark: SparkSession, root: str) -> DataFrame:
    """Deploy the largest pending release build; the next (or, if refused, the same) overrides."""
    t = release_ledger(spark, root)
    res = _deploy_plan.run_deploy(t, largest_pending_build(t), JOB_ACTOR, JOB_TIME,
                                  work_dir(spark, "deploy", fresh=True))
    return _overrides_out(res.tables.setting_overrides)


def rollback_release(spark: SparkSession, root: str) -> DataFrame:
    """Take back all builds deployed since the release began, unless anything drifted."""
    done = _release.roll_back_since(release_ledger(spark, root), RELEASE_START, JOB_ACTOR, JOB_TIME,
                                    work_dir(spark, "rollback-release", fresh=True))
    return _overrides_out(done.tables.setting_overrides)


def rollback_build(spark: SparkSession, root: str) -> DataFrame:
    """Roll back the last deployed build exactly, unless it drifted."""
    t = _t(spark, root)
    res = _deploy_plan.run_deploy(t, last_deployed_build(t), JOB_ACTOR, JOB_TIME,
                                  work_dir(spark, "rollback", fresh=True), rollback=True)
    return _overrides_out(res.tables.setting_overrides)


def rollback_build_pinned(spark: SparkSession, root: str) -> DataFrame:
    """Roll back the last deployed build writing old effective values."""
    t = _t(spark, root)
    res = _deploy_plan.run_deploy(t, last_deployed_build(t), JOB_ACTOR, JOB_TIME,
                                  work_dir(spark, "rollback", fresh=True), rollback=True,
                                  restore="pinned")
    return _overrides_out(res.tables.setting_overrides)


def deploy_build_queue(spark: SparkSession, root: str) -> DataFrame:
    """Deploy every pending build in id order, each on the state the previous left."""
    t = _t(spark, root)
    pending = _builds.headers(t.change_builds).filter(~F.col("is_deployed")).select(
        "build_id", F.lit(1).alias("_all"))
    queue = number_within(pending, ["_all"], [F.col("build_id").asc()], "position")
    outcomes, _ = _deploy_plan.run_queue(t, queue, JOB_ACTOR, JOB_TIME,
                                         work_dir(spark, "queue", fresh=True))
    return outcomes


def replay_build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Overrides rebuilt by replaying every deployed build onto the baseline."""
    return _reporting.replay_ledger(_t(spark, root))


def build_impact_preview(spark: SparkSession, root: str) -> DataFrame:
    """Report scopes the first pending build would change."""
    t = _t(spark, root)
    return _reporting.impact_preview(t, first_pending_build(t), JOB_ACTOR, JOB_TIME)


def export_settings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The report written as a dated snapshot partitioned by client."""
    return _reporting.export_snapshot(_t(spark, root), JOB_TIME.date(),
                                      work_dir(spark, "snapshots", fresh=True))


# Imports ---------------------------------------------------------------------------

def import_sheet_to_build(spark: SparkSession, root: str) -> DataFrame:
    """The first complete sheet imported as a new build against stored values."""
    t = _t(spark, root)
    sid, ticket = first_complete_sheet(t)
    bid = _builds.next_build_id(t)
    detail, _ = _imports.import_sheet(t, sid, bid, ticket, JOB_ACTOR, JOB_TIME,
                                      work_dir(spark, "import", fresh=True))
    return _detail_out(detail)


def import_sheet_to_build_effective(spark: SparkSession, root: str) -> DataFrame:
    """The first complete sheet imported against inherited effective values.

    The written detail keeps both old values, so the effective value is read
    back from it rather than recomputed.
    """
    t = _t(spark, root)
    sid, ticket = first_complete_sheet(t)
    bid = _builds.next_build_id(t)
    detail, _ = _imports.import_sheet(t, sid, bid, ticket, JOB_ACTOR, JOB_TIME,
                                      work_dir(spark, "import", fresh=True), baseline="effective")
    op = (F.when(F.col("operation_id") == 3, "delete").when(F.col("operation_id") == 2, "insert")
          .otherwise("update"))
    return detail.select("build_id", "level", "entity_id", "procedure_id", "setting_id",
                         "value_new", F.col("value_old_effective").alias("value_old"),
                         F.col("value_old").alias("value_old_stored"), op.alias("operation"))


def _detail_out(detail: DataFrame) -> DataFrame:
    op = (F.when(F.col("operation_id") == 3, "delete").when(F.col("operation_id") == 2, "insert")
          .otherwise("update"))
    return detail.select("build_id", "level", "entity_id", "procedure_id", "setting_id",
                         "value_new", "value_old", op.alias("operation"))


def import_all_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every complete sheet imported as its own build in one run."""
    return _imports.import_all(_t(spark, root), JOB_ACTOR, JOB_TIME,
                               work_dir(spark, "import-all", fresh=True))


def release_all_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every complete sheet imported and deployed in upload order: one row per change."""
    done = _release.release_sheets(_t(spark, root), JOB_ACTOR, JOB_TIME,
                                   work_dir(spark, "release", fresh=True))
    return done.changes.select("sheet_id", "build_id", "level", "entity_id", "procedure_id",
                               "setting_id", "value_new", "value_old", "operation")


def tier_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Tier amounts of the sheets that no active tier can take."""
    return _imports.tier_change_rejects(_t(spark, root))


def program_type_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods of one program type for every scope, over all report snapshots."""
    return _snapshots.program_type_periods(spark.read.parquet(f"{root}/report_snapshots.parquet"))


def reimport_no_change_check(spark: SparkSession, root: str) -> DataFrame:
    """Import the first complete sheet, deploy it, and import it again: the second
    import's changes, which should be empty."""
    t = _t(spark, root)
    sid, ticket = first_complete_sheet(t)
    bid = _builds.next_build_id(t)
    out = work_dir(spark, "reimport", fresh=True)
    _imports.import_sheet(t, sid, bid, ticket, JOB_ACTOR, JOB_TIME, f"{out}/first")
    built = t.repoint(
        build_changes=_storage.committed(spark, f"{out}/first/build_changes"),
        change_builds=_storage.committed(spark, f"{out}/first/change_builds"))
    res = _deploy_plan.run_deploy(built, bid, JOB_ACTOR, JOB_TIME, f"{out}/deploy",
                                  on_drift="overwrite")
    rows = _sheets.kept_rows(res.tables.sheet_rows.filter(F.col("sheet_id") == sid))
    again = _imports.proposed_changes(res.tables, rows, "stored")
    return again.select("level", "entity_id", "procedure_id", "setting_id", "value_new",
                        "value_old")


# Audits ------------------------------------------------------------------------

def override_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys among overrides, active tiers and active amounts."""
    return _audit.override_key_audit(_t(spark, root))


def orphan_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Overrides at unsupported levels, unknown settings or missing or inactive entities."""
    return _audit.orphan_overrides(_t(spark, root))


def stale_tier_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount rows no report reads."""
    return _audit.stale_tier_amounts(_t(spark, root))


def plans_missing_active_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Live plans lacking an active tier 1, 2 or 3."""
    return _audit.plans_missing_active_tiers(_t(spark, root))


def plan_tier_amount_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Tier amounts of live plans pivoted per plan and procedure."""
    return _audit.plan_tier_amount_pivot(_t(spark, root))


def reason_ticket_trail(spark: SparkSession, root: str) -> DataFrame:
    """Tickets named in audit reasons."""
    return _audit.reason_ticket_trail(_t(spark, root))


def redundant_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Overrides equal to what their scope would inherit anyway."""
    return _audit.redundant_overrides(_t(spark, root))


def validate_import_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Validate every upload: column check, row counts and the written error report."""
    t = _t(spark, root)
    out = _validation.validate_sheets(t, work_dir(spark, "validate", fresh=True))
    return _validation.read_errors(t, out)
