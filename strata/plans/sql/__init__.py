"""Reference SQL (DuckDB dialect) stating what each warehouse query returns.

Each ``<name>.sql`` file holds one query over the raw tables, registered as
views under their own names.  The base relations (silver models and gold
models) live in ``relations.sql`` and are prefixed as common table
expressions, so a query file can name ``silver_sales`` or ``fact_sales``
directly.  The test suite runs these files with DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    out = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and n != "relations.sql":
            out.append(n[:-4])
    return sorted(out)


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of query ``name``, base relations included."""
    body = _read(name).strip().rstrip(";")
    relations = _read("relations").strip()
    if re.match(r"^\w+ AS \(", body):
        # The query adds its own common table expressions after the base ones.
        return f"WITH\n{relations}\n{body}"
    return f"WITH\n{relations.rstrip(',')}\n{body}"
