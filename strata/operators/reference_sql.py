"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each `<query>.sql` file is an independent statement of one query's result over
the tables registered as views under their names; tests compare the Spark job
with it. A line `-- include: <fragment>` pulls in the CTEs of `<fragment>.sql`
shared by several statements.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_text(name: str) -> str:
    """The statement for `name` with its included fragments expanded."""
    return _INCLUDE.sub(lambda m: sql_text(m.group(1)).rstrip() + "\n", _raw(name))


def available() -> list[str]:
    """Names of complete statements (fragments start with an underscore)."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files
                  if f.name.endswith(".sql") and not f.name.startswith("_"))
