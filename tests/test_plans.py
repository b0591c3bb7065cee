"""Physical plans stay inside the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from strata.plans import jobs

JOBS = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "fact_sales",
    "revenue_by_month_category",
    "top_products_by_revenue",
    "customer_order_summary",
    "fact_sales_version_at_order",
    "check_duplicate_order_lines",
    "check_sales_references",
    "profile_unknown_product_keys",
    "profile_duplicate_customers",
    "customer_key_crosswalk",
    "column_profile",
    "dimension_key_fanout",
    "silver_sales_imputation_audit",
    "dim_customer_deduplicated",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_silver_sales_is_one_narrow_stage(spark, data_root):
    plan = jobs.silver_sales(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.order_fulfillment_days(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "sls_prd_key" not in plan and "sls_price" not in plan


def test_deduplicated_customers_have_one_row_each(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/odd"
    df = jobs.dim_customer_deduplicated(spark, folder)
    silver_ids = jobs.silver_customers(spark, folder).filter(F.col("cst_id").isNotNull()).count()
    row = df.agg(F.count(F.lit(1)), F.count_distinct("crm_key_1"), F.max("surrogate_key")).first()
    assert row[0] == row[1] == row[2] == silver_ids
