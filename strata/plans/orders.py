"""Analyses of the cleaned order lines: whole lines, baskets and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.shuffles import shuffle_by

LINE_KEY = ["sls_ord_num", "sls_cust_id", "sls_prd_key"]


def consolidate_order_lines(sales: DataFrame) -> DataFrame:
    """One line per order, customer and product, with summed quantity and total.

    The price stays where all merged lines agree on it; each date is the latest
    of the merged lines.  ``lines`` counts the lines merged.  Few lines repeat, so
    they are shuffled before they are grouped: grouping a whole input split first
    would hold nearly all its lines in memory and merge almost none.
    """
    price = F.when(F.min("sls_price") == F.max("sls_price"), F.min("sls_price"))
    return shuffle_by(sales, *LINE_KEY, rows=sales.count()).groupBy(*LINE_KEY).agg(
        *[F.max(c).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("sls_sales", "sls_quantity")],
        price.alias("sls_price"),
        F.count(F.lit(1)).alias("lines"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    ``lift`` is the number of orders with both, over the number expected if
    products were bought independently.  Repeated lines are reduced before the
    pairs are formed, so an order yields each of its pairs once.
    """
    bought = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct()
    orders = bought.select(F.count_distinct("order")).scalar()
    # Filtered as the join of the pairs needs it, so that both uses share one shuffle of the lines.
    known = bought.filter("order is not null and product is not null")
    unnumbered = bought.filter("order is null and product is not null")
    popularity = known.unionAll(unnumbered).groupBy("product").count()
    first = known.withColumnRenamed("product", "product_a")
    second = known.withColumnRenamed("product", "product_b")
    pairs = (
        first.join(second, "order")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    return (
        pairs.join(popularity.toDF("product_a", "orders_a"), "product_a")
        .join(popularity.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_both",
            "orders_a",
            "orders_b",
            (F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: buying customers, their share and revenue.

    Lines are first summed per customer and month, so a customer brings at most
    one row a month to the window that finds the first one.
    """
    monthly = (
        sales.filter("sls_cust_id is not null and sls_order_dt is not null")
        .groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum(F.col("sls_sales").cast("bigint")).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
