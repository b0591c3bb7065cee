"""Reports over the star schema and the silver tables.

Revenue rollups, per-customer summaries, shipping speed, fan-out audits,
approximate distinct counts and quantiles, the as-of (version at order
date) product join, and current product versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.shuffles import shuffle_by


def _lookup(df: DataFrame, small: bool | None) -> DataFrame:
    """Broadcast a lookup side: when ``small`` is known use it, else check the size."""
    if small is None:
        return broadcast_if_small(df)
    return F.broadcast(df) if small else df
from strata.operators.ranking import current_rows

# Relative standard deviation asked of the distinct-count sketch; 1% keeps
# estimates comfortably within a 5% error bound.
DISTINCT_RSD = 0.01
# Relative rank error asked of the quantile sketch (bound is 1%).
QUANTILE_ACCURACY = 1000
TOP_PRODUCTS = 10


def _sum0(c: str):
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")


def revenue_by_month_category(
    fact: DataFrame, dim_product: DataFrame, small_dim: bool | None = None, *, fact_rows: int | None = None
) -> DataFrame:
    """Revenue, units, lines and distinct orders per order month and category.

    An order has few lines of one category, so lines are shuffled before they are
    grouped by order: grouping a whole input split first would hold most of it in
    memory.  ``fact_rows`` is about the number of fact rows, counted when not given.
    """
    prod = _lookup(dim_product.select(F.col("surrogate_key").alias("__pk"), "category_name"), small_dim)
    joined = fact.join(prod, fact["product_key"] == prod["__pk"], "left")
    lines = joined.select(
        F.trunc("order_date", "month").alias("order_month"), "category_name", "order_number", "revenue", "quantity_sold"
    )
    lines = shuffle_by(lines, "order_month", "category_name", "order_number", rows=fact.count() if fact_rows is None else fact_rows)
    return lines.groupBy("order_month", "category_name").agg(
        _sum0("revenue").alias("revenue"),
        _sum0("quantity_sold").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_number").cast("bigint").alias("orders"),
    )


def revenue_by_country(fact: DataFrame, dim_customer: DataFrame, small_dim: bool | None = None) -> DataFrame:
    """Revenue, distinct buying customers and lines per order year and country."""
    cust = _lookup(dim_customer.select(F.col("surrogate_key").alias("__ck"), "crm_key_1", "country"), small_dim)
    joined = fact.join(cust, fact["customer_key"] == F.col("__ck"), "left")
    return joined.groupBy(F.year("order_date").alias("order_year"), F.col("country")).agg(
        _sum0("revenue").alias("revenue"),
        F.count_distinct("crm_key_1").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """The ``top`` products by revenue within each category (ties by product key).

    Revenue is first aggregated per product key (map-side combined), so the
    ranking window sees one row per product, not per line.
    """
    per_product = (
        fact.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum0("revenue").alias("revenue"))
    )
    prod = dim_product.select(
        F.col("surrogate_key").alias("product_key"), "category_name", "crm_key_3", "name"
    )
    joined = per_product.join(prod, "product_key", "inner")
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "category_name", "product_key", "crm_key_3", "name", "revenue", "rank"
    )


def customer_order_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders, lines, revenue and first/last order date per customer key in the fact."""
    per_key = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            _sum0("revenue").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    cust = dim_customer.select(F.col("surrogate_key").alias("customer_key"), "crm_key_1")
    return per_key.join(cust, "customer_key", "inner").select(
        "customer_key", "crm_key_1", "orders", "lines", "revenue", "first_order", "last_order"
    )


def order_fulfillment_days(sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean days from order to shipment, share shipped after due."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    late = F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), F.lit(1.0)).otherwise(F.lit(0.0))
    return dated.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.avg(F.datediff("sls_ship_dt", "sls_order_dt").cast("double")).alias("avg_ship_days"),
        F.avg(late).alias("late_share"),
    )


def fact_fanout_audit(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Line and revenue totals of silver sales against the fact, and the surplus."""
    s = sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_lines"), _sum0("sls_sales").alias("silver_revenue")
    )
    f = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_lines"), _sum0("revenue").alias("fact_revenue")
    )
    both = s.select(
        "silver_lines",
        f.select("fact_lines").scalar().alias("fact_lines"),
        "silver_revenue",
        f.select("fact_revenue").scalar().alias("fact_revenue"),
    )
    return both.select(
        "silver_lines",
        "fact_lines",
        "silver_revenue",
        "fact_revenue",
        (F.col("fact_lines") - F.col("silver_lines")).alias("extra_lines"),
        (F.col("fact_revenue") - F.col("silver_revenue")).alias("extra_revenue"),
    )


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month, with exact line counts."""
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("customers_est"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def approx_price_quantiles(
    fact: DataFrame, dim_product: DataFrame, accuracy: int = QUANTILE_ACCURACY, small_dim: bool | None = None
) -> DataFrame:
    """Sketch-based median and 90th percentile of unit price per category."""
    prod = _lookup(dim_product.select(F.col("surrogate_key").alias("__pk"), "category_name"), small_dim)
    priced = fact.filter(F.col("price").isNotNull())
    joined = priced.join(prod, priced["product_key"] == prod["__pk"], "left")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("category_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("__q"))
        .select(
            "category_name",
            "lines",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
        )
    )


def fact_sales_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line joined to the product version valid on its order date.

    An equi join on the product key with a range condition on the dates;
    lines with no valid version stay once with NULL version columns.  The
    versions side is broadcast when its row count is proven small;
    otherwise it is a shuffle join on the key, skew-split by adaptive
    execution.
    """
    p = broadcast_if_small(
        products.select(
            F.col("prd_clean_key").alias("__key"),
            F.col("prd_start_dt").alias("__start"),
            F.col("prd_end_dt").alias("__end"),
            "prd_id",
            "prd_cost",
        )
    )
    cond = (
        (sales["sls_prd_key"] == p["__key"])
        & (p["__start"] <= sales["sls_order_dt"])
        & (p["__end"].isNull() | (sales["sls_order_dt"] <= p["__end"]))
    )
    joined = sales.join(p, cond, "left")
    margin = F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col(
        "prd_cost"
    ).cast("bigint")
    return joined.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_quantity",
        "sls_sales",
        "prd_id",
        "prd_cost",
        margin.alias("margin"),
    )


def current_product_versions(products: DataFrame) -> DataFrame:
    """Each raw product key's latest-ending versions (open counts as latest), with version count."""
    versions = products.groupBy(F.col("prd_key").alias("__key")).agg(F.count(F.lit(1)).alias("versions"))
    current = current_rows(products, ["prd_key"], "prd_end_dt")
    return current.join(versions, F.col("prd_key").eqNullSafe(F.col("__key"))).select(
        "prd_id", "prd_key", "prd_clean_key", "prd_start_dt", "prd_end_dt", F.col("versions").cast("bigint")
    )


def dimension_key_fanout(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Natural keys that match several dimension rows, and the fact lines they multiply.

    One row per (dimension, join_key) whose key is carried by more than one
    dimension row: dim_rows, the silver sales lines carrying the key,
    extra_lines = lines x (dim_rows - 1) and extra_revenue likewise.  Both
    sides are aggregated per key before they are joined.
    """

    def side(name: str, dim: DataFrame, dim_key: str, sales_key: str) -> DataFrame:
        repeated = (
            dim.filter(F.col(dim_key).isNotNull())
            .groupBy(F.col(dim_key).cast("string").alias("join_key"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("dim_rows"))
            .filter(F.col("dim_rows") > 1)
        )
        lines = (
            sales.filter(F.col(sales_key).isNotNull())
            .groupBy(F.col(sales_key).cast("string").alias("join_key"))
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("silver_lines"),
                F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("__rev"),
            )
        )
        joined = repeated.join(lines, "join_key", "left")
        n = F.coalesce(F.col("silver_lines"), F.lit(0)).cast("bigint")
        rev = F.coalesce(F.col("__rev"), F.lit(0)).cast("bigint")
        extra = F.col("dim_rows") - 1
        return joined.select(
            F.lit(name).alias("dimension"),
            "join_key",
            "dim_rows",
            n.alias("silver_lines"),
            (n * extra).alias("extra_lines"),
            (rev * extra).alias("extra_revenue"),
        )

    return side("dim_customer", dim_customer, "crm_key_1", "sls_cust_id").unionByName(
        side("dim_product", dim_product, "crm_key_3", "sls_prd_key")
    )
