"""Declared schemas of the settings tables and a lazy bundle that loads them.

Every table is read with its declared schema, so a file with a drifted schema
fails at the scan instead of deep inside a plan. The bundle is immutable:
operators that change a table return a new bundle with that table replaced,
which is how one plan can read the state before and after a deploy.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()
_AMT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHEET_TEXT_COLUMNS = [
    "hierarchy", "client_name", "plan_name", "treatment_code", "treatment_category",
    "treatment_name", "note", "di_savings", "di_max_incentive", "di_min_incentive",
    "static_tier_1", "static_tier_2", "static_tier_3", "incentive_type", "modify_type",
    "ticket",
]

SCHEMAS: dict[str, T.StructType] = {
    "setting_catalog": _schema(
        ("setting_id", _I), ("setting_name", _S), ("setting_group", _S),
        ("setting_subgroup", _S), ("is_implemented", _B), ("definition_id", _I),
        ("default_value", _S), ("category_name", _S)),
    "treatment_catalog": _schema(
        ("treatment_code", _S), ("treatment_name", _S), ("category_code", _S),
        ("is_active", _B)),
    "client_accounts": _schema(
        ("client_id", _L), ("client_name", _S), ("external_client_id", _S),
        ("is_active", _B), ("date_added", _TS)),
    "benefit_plans": _schema(
        ("plan_id", _L), ("client_id", _L), ("plan_name", _S), ("is_active", _B),
        ("date_added", _TS)),
    "treatment_offers": _schema(
        ("owner_level", _I), ("owner_id", _L), ("treatment_code", _S), ("is_active", _B)),
    "setting_overrides": _schema(
        ("level", _I), ("entity_id", _L), ("procedure_id", _L), ("setting_id", _I),
        ("setting_value", _S), ("modified_reason", _S), ("modified_by", _S),
        ("date_modified", _TS)),
    "plan_tiers": _schema(
        ("tier_id", _L), ("plan_id", _L), ("tier_number", _I), ("is_active", _B),
        ("date_added", _TS)),
    "tier_amounts": _schema(
        ("amount_id", _L), ("tier_id", _L), ("procedure_id", _L), ("amount", _AMT),
        ("nominal_amount", _AMT), ("is_active", _B), ("added_by", _S),
        ("date_added", _TS), ("date_active", _TS), ("modified_by", _S),
        ("date_modified", _TS), ("modified_reason", _S)),
    "sheet_uploads": T.StructType(
        list(_schema(("sheet_id", _L), ("file_name", _S), ("uploaded_by", _S),
                     ("uploaded_at", _TS), ("ticket", _S)).fields)
        + [T.StructField("column_names", T.ArrayType(_S, True), True)]),
    "sheet_rows": _schema(("sheet_id", _L), ("line_no", _L),
                          *[(c, _S) for c in SHEET_TEXT_COLUMNS]),
    "change_builds": _schema(
        ("build_id", _L), ("build_name", _S), ("is_deployed", _B),
        ("date_last_deployed", _TS), ("date_last_rolled_back", _TS), ("ticket", _S),
        ("import_type", _S), ("environment", _S), ("notes", _S), ("date_added", _TS),
        ("added_by", _S)),
    "build_changes": _schema(
        ("detail_id", _L), ("build_id", _L), ("level", _I), ("entity_id", _L),
        ("entity_name", _S), ("procedure_id", _L), ("setting_id", _I), ("value_new", _S),
        ("value_old", _S), ("value_old_effective", _S), ("operation_id", _I)),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a folder: `<root>/<name>.parquet`, or `<root>/<name>`."""
    single = os.path.join(root, f"{name}.parquet")
    if root.startswith(("file:", "hdfs:", "s3", "gs:", "abfs")) or os.path.exists(single):
        return single
    return os.path.join(root, name)


CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema, keeping only the declared columns.

    `path` is a Parquet location, or `table:<name>` for a table of the
    session catalog, whose columns are cast to the declared types.
    """
    schema = SCHEMAS[name]
    if path.startswith(CATALOG_PREFIX):
        df = spark.table(path[len(CATALOG_PREFIX):])
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Tables:
    """The settings state: one DataFrame per table, loaded on first use.

    `Tables.at(spark, root)` reads `<root>/<name>.parquet`; `replace(...)`
    returns a bundle in which some tables are given DataFrames (the next
    state of a deploy, a sheet of a single upload, and so on).
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str],
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self._paths = dict(paths)
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Tables:
        return cls(spark, {n: table_path(root, n) for n in SCHEMAS})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> Tables:
        """The tables of a catalog database (or the current one), by their names."""
        qual = f"{database}." if database else ""
        return cls(spark, {n: f"{CATALOG_PREFIX}{qual}{n}" for n in SCHEMAS})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self._paths[name], name)
        return self._frames[name]

    def path(self, name: str) -> str:
        return self._paths[name]

    def replace(self, **frames: DataFrame) -> Tables:
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        merged = {**self._frames, **frames}
        return Tables(self.spark, self._paths, merged)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view (`<prefix><name>`) for Spark SQL."""
        names = []
        for name in SCHEMAS:
            getattr(self, name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names

    def repoint(self, **paths: str) -> Tables:
        """A bundle in which some tables are read from other locations."""
        frames = {k: v for k, v in self._frames.items() if k not in paths}
        return Tables(self.spark, {**self._paths, **paths}, frames)
