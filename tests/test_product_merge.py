"""Merging product versions: moved and repeated ids, and an unreadable commit log."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.errors import AnalysisException

from strata.plans.merges import upsert_product_batches
from strata.sources.schemas import raw_schema
from strata.sources.versioned import VersionedTable


def _batch(spark, *rows):
    full = [(i, key, "Frame", "10", "R ", start, None) for i, key, start in rows]
    return spark.createDataFrame(full, raw_schema("crm_prd_info"))


def test_moved_id_is_stored_once_and_both_keys_are_rebuilt(spark, tmp_path):
    first = _batch(spark, (1, "AA-BB-X1", "2020-01-01"), (2, "AA-BB-X1", "2021-01-01"), (3, "AA-BB-Y2", "2020-06-01"))
    second = _batch(spark, (2, "AA-BB-X1", "2021-02-01"), (2, "AA-BB-Y2", "2021-05-01"))
    table = VersionedTable(spark, str(tmp_path / "products"))
    rows = upsert_product_batches(table, [("a", first), ("b", second)]).collect()
    ends = {r.prd_id: (r.prd_key, r.prd_end_dt) for r in rows}
    assert len(rows) == 3
    assert ends == {
        1: ("AA-BB-X1", None),
        2: ("AA-BB-Y2", None),
        3: ("AA-BB-Y2", datetime.date(2021, 4, 30)),
    }


def test_unreadable_log_raises_and_keeps_versions(spark, tmp_path):
    path = tmp_path / "products"
    table = VersionedTable(spark, str(path))
    upsert_product_batches(table, [("a", _batch(spark, (1, "AA-BB-X1", "2020-01-01")))])
    os.rename(path / "_log", path / "kept")
    (path / "_log").mkdir()
    with pytest.raises(AnalysisException):
        upsert_product_batches(table, [("b", _batch(spark, (2, "AA-BB-X1", "2021-01-01")))])
    assert spark.read.parquet(str(path / "v=1")).count() == 1
