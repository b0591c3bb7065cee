"""Jobs that keep tables between runs: a second run replaces or resumes, and never doubles."""

from __future__ import annotations

import pytest

from strata.operators.storage import LASTING_ROOT, lasting_path
from strata.plans import jobs

JOBS = [
    jobs.build_silver,
    jobs.sales_quarantine,
    jobs.export_gold_partitioned,
    jobs.stream_silver_sales,
    jobs.stream_fact_sales,
    jobs.stream_daily_revenue,
    jobs.stream_quarantine_counts,
]


@pytest.fixture
def lasting_root(spark, tmp_path):
    spark.conf.set(LASTING_ROOT, str(tmp_path))
    yield tmp_path
    spark.conf.unset(LASTING_ROOT)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_second_run_gives_the_same_rows(spark, data_root, lasting_root, job):
    first = sorted(map(str, job(spark, f"{data_root}/odd").collect()))
    assert first and any(lasting_root.iterdir())
    assert sorted(map(str, job(spark, f"{data_root}/odd").collect())) == first


def test_sources_do_not_share_a_folder(spark, lasting_root):
    paths = [lasting_path(spark, "sales", source) for source in ("/raw/a", "/raw/a/", "/raw/b")]
    assert paths[0] == paths[1] != paths[2]


def test_without_a_root_every_run_is_new(spark):
    assert lasting_path(spark, "sales", "/raw/a") != lasting_path(spark, "sales", "/raw/a")
