"""Order lines are shuffled once, and not grouped before, where hardly any of them share a group."""

import pytest

from strata.operators import shuffles
from strata.plans.orders import consolidate_order_lines, products_bought_together
from strata.plans.reports import revenue_by_month_category


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark):
    rows = [("o1", "a", 1), ("o1", "b", 1), ("o1", "b", 1), ("o2", "a", 2), ("o2", "b", None), ("o3", "a", 3), (None, "a", 3)]
    return spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id int").selectExpr(
        "*", *[f"date'2024-01-02' {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")], "4 sls_sales", "2 sls_quantity", "2 sls_price"
    )


def test_lines_are_not_grouped_before_their_shuffle(spark, sales):
    merged = consolidate_order_lines(sales)
    assert plan(merged).rindex("Aggregate") < plan(merged).index("Exchange hashpartitioning")
    got = {(r.sls_ord_num, r.sls_cust_id, r.sls_prd_key): (r.lines, r.sls_sales, r.sls_price) for r in merged.collect()}
    assert len(got) == 6 and got["o1", 1, "b"] == (2, 8, 2) and got["o2", None, "b"] == (1, 4, 2)


def test_revenue_lines_are_not_grouped_before_their_shuffle(spark, sales):
    fact = sales.selectExpr("sls_ord_num order_number", "if(sls_prd_key = 'a', 1, 9) product_key", "sls_order_dt order_date", "4 revenue", "2 quantity_sold")
    products = spark.createDataFrame([(1, "Bikes")], "surrogate_key bigint, category_name string")
    revenue = revenue_by_month_category(fact, products, True)
    assert plan(revenue).rindex("Aggregate") < plan(revenue).rindex("Exchange hashpartitioning")
    assert {r.category_name: (r.revenue, r.units, r.lines, r.orders) for r in revenue.collect()} == {"Bikes": (16, 8, 4, 3), None: (12, 6, 3, 2)}


def test_pairs_and_popularity_share_one_shuffle_of_the_lines(spark, sales):
    pairs = products_bought_together(sales)
    assert [(r.product_a, r.product_b, r.orders_both, r.orders_b) for r in pairs.collect()] == [("a", "b", 2, 2)]
    # One more filter on the product alone would make the lines of the popularity another shuffle.
    assert "Filter isnotnull(sls_prd_key" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_large_tables_are_shuffled_over_more_tasks(spark, monkeypatch):
    rows = spark.range(100).selectExpr("id % 50 as k")
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 5)
    assert shuffles.shuffle_by(rows, "k", rows=100).rdd.getNumPartitions() == 20
