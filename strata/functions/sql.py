"""The same helpers as SQL functions, for users who write Spark SQL.

They are SQL-bodied temporary functions: Spark inlines them into the plan,
so they run inside whole-stage code generation like the Column versions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "procedure_key": """(code STRING) RETURNS BIGINT RETURN
        CASE WHEN (CASE WHEN length(trim(code)) = 5 THEN concat('9', trim(code)) ELSE trim(code) END)
                  RLIKE '^[0-9]+$'
             THEN try_cast(CASE WHEN length(trim(code)) = 5 THEN concat('9', trim(code))
                                ELSE trim(code) END AS BIGINT) END""",
    "append_reason": """(old STRING, ticket STRING) RETURNS STRING RETURN
        CASE WHEN old IS NOT NULL AND ticket IS NOT NULL THEN concat(old, '; ', ticket)
             ELSE coalesce(old, ticket) END""",
    "name_key": """(s STRING) RETURNS STRING RETURN lower(rtrim(s))""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions in the session."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
