"""Reading an uploaded spreadsheet export (CSV or Parquet) into the sheet tables.

A sheet file carries the sixteen template headers ('Hierarchy', 'Client
Name', ...). Headers are matched ignoring case and trailing spaces and
renamed to the column names of `sheet_rows`; every cell is kept as text.
Lines are numbered in file order, and the header as uploaded becomes a
`sheet_uploads` row, so the file goes through the same validation and import
as the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import number_within
from strata.sources.tables import SCHEMAS, SHEET_TEXT_COLUMNS

# Template headers in order, paired with the sheet_rows column each one fills.
TEMPLATE_COLUMNS = dict(zip(
    ["Hierarchy", "Client Name", "Plan Name", "Treatment Code", "Treatment Category",
     "Treatment Name", "Note", "DI Savings", "DI Max Incentive", "DI Min Incentive",
     "Static Tier 1", "Static Tier 2", "Static Tier 3", "Incentive Type", "Modify Type",
     "Ticket"],
    SHEET_TEXT_COLUMNS))


def read_sheet_file(spark: SparkSession, path: str, sheet_id: int, fmt: str = "csv",
                    file_name: str | None = None, uploaded_by: str = "",
                    uploaded_at: dt.datetime | None = None,
                    ticket: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(sheet_rows, sheet_uploads) frames for one uploaded file.

    Of headers that repeat, the first column counts. Missing template columns are
    null in the rows and show up as 'missing' in the header check; extra columns are dropped from the rows but kept in
    the upload's column_names.
    """
    if fmt == "csv":
        csv = spark.read.options(multiLine=True, escape='"')
        first = csv.csv(path).head()
        header = [name or "" for name in first] if first else []
        # Columns go by place, so names may repeat or be blank.
        names = [f"_{i}" for i in range(len(header))]
        schema = ", ".join(f"{n} string" for n in names) or "_0 string"
        raw = csv.option("header", True).schema(schema).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
        header = names = list(raw.columns)
    by_key = {}
    for name, title in zip(names, header):
        by_key.setdefault(title.rstrip(" ").lower(), name)
    cells = []
    for template, column in TEMPLATE_COLUMNS.items():
        found = by_key.get(template.lower())
        cells.append((F.col(f"`{found}`").cast("string") if found
                      else F.lit(None).cast("string")).alias(column))
    ordered = raw.select(F.monotonically_increasing_id().alias("_pos"), *cells)
    numbered = number_within(ordered.withColumn("sheet_id", F.lit(sheet_id).cast("bigint")),
                             ["sheet_id"], [F.col("_pos").asc()], "line_no")
    rows = numbered.select(*SCHEMAS["sheet_rows"].fieldNames())
    upload = spark.createDataFrame(
        [(sheet_id, file_name or path.rsplit("/", 1)[-1], uploaded_by,
          uploaded_at or dt.datetime.now(), ticket, header)], SCHEMAS["sheet_uploads"])
    return rows, upload
