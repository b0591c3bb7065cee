"""Every job with reference SQL returns the same multiset of rows as DuckDB.

Runs over the sf0.01 tables and over the small table copy that carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from strata.plans import jobs
from strata.plans.sql import available, reference_sql
from tests.oracle import diff, duckdb_rows, normalize, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    job = getattr(jobs, name)
    cols, rows = spark_rows(job(spark, path))
    ref_cols, ref_rows = duckdb_rows(path, reference_sql(name))
    assert cols == ref_cols
    a, b = normalize(rows), normalize(ref_rows)
    assert a == b, diff(a, b)
