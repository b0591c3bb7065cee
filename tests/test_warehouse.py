"""Warehouse jobs whose results SQL cannot state exactly: sketches, refreshes, merges."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs, merges
from strata.plans.warehouse import gold_from_silver, silver_tables
from strata.sources.raw import read_declared
from strata.sources.versioned import VersionedTable


def _scratch():
    return tempfile.mkdtemp(prefix="strata-test-")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    est = {r.order_month: (r.customers_est, r.lines) for r in jobs.approx_distinct_customers_by_month(spark, path).collect()}
    sales = jobs.silver_sales(spark, path)
    exact = sales.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
        F.count_distinct("sls_cust_id").alias("d"), F.count(F.lit(1)).alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        got, lines = est[r.m]
        assert lines == r.n
        if r.d == 0:
            assert got == 0
        else:
            assert abs(got - r.d) <= 0.05 * r.d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.category_name: r for r in jobs.approx_price_quantiles(spark, path).collect()}
    g = gold_from_silver(silver_tables(spark, path))
    joined = g.fact_sales.filter(F.col("price").isNotNull()).join(
        g.dim_product.select(F.col("surrogate_key").alias("product_key"), "category_name"), "product_key", "left"
    )
    groups = {}
    for r in joined.select("category_name", "price").collect():
        groups.setdefault(r.category_name, []).append(r.price)
    assert set(groups) == set(got)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat].lines == n
        for q, value in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, f"{value} not a price of {cat}"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_quarantine_split_is_exact(spark, data_root):
    path = f"{data_root}/odd"
    out = jobs.sales_quarantine(spark, path)
    silver = jobs.silver_sales(spark, path)
    assert out.count() == silver.count()
    assert out.drop("reasons").exceptAll(silver).count() == 0


def _split(df, parts):
    tagged = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [tagged.filter(F.col("__p") == i).drop("__p") for i in range(parts)]


def test_customer_merge_any_split_order_and_replay(spark, data_root):
    raw = read_declared(spark, f"{data_root}/odd", "crm_cust_info")
    expected = jobs.silver_customers(spark, f"{data_root}/odd")
    batches = _split(raw, 3)
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        target = VersionedTable(spark, _scratch())
        got = merges.upsert_customer_batches(target, [(f"b{i}", batches[i]) for i in order])
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_product_merge_any_split_order_and_replay(spark, data_root):
    raw = read_declared(spark, f"{data_root}/odd", "crm_prd_info")
    expected = jobs.silver_products(spark, f"{data_root}/odd")
    batches = _split(raw, 3)
    target = VersionedTable(spark, _scratch())
    # The replayed batch comes under a new id, so it is merged again.
    got = merges.upsert_product_batches(target, [("b2", batches[2]), ("b0", batches[0]), ("b1", batches[1]), ("b2-again", batches[2])])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_resume_without_loss_or_repeat(spark, data_root, tmp_path):
    from strata.streaming import sales as streams

    raw = read_declared(spark, f"{data_root}/sf0.001", "crm_sales_details")
    landing = str(tmp_path / "landing")
    parts = _split(raw, 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    dsink, dckpt = str(tmp_path / "dsink"), str(tmp_path / "dckpt")
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/part={i}")
        # Each run consumes what has landed so far, then stops.
        source = streams.read_sales_stream(spark, f"{landing}/part=*")
        streams.run(streams.start_silver_sales(source, sink, ckpt))
        source = streams.read_sales_stream(spark, f"{landing}/part=*")
        streams.run(streams.start_daily_revenue(source, dsink, dckpt))
    got = spark.read.parquet(sink)
    expected = jobs.silver_sales(spark, f"{data_root}/sf0.001")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    daily = streams.daily_revenue_table(spark, dsink)
    exact = expected.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units"),
    )
    assert daily.exceptAll(exact).count() == 0 and exact.exceptAll(daily).count() == 0
