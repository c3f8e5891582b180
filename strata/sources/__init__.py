"""Table schemas and loading."""

from strata.sources.tables import SCHEMAS, SHEET_TEXT_COLUMNS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "SHEET_TEXT_COLUMNS", "Tables", "read_table", "table_path"]
