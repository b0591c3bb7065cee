"""Gold models: customer and product dimensions and the sales fact.

The dimensions get gap-free surrogate keys (see
:func:`strata.operators.keys.with_surrogate_key`).  The fact swaps the natural
customer and product keys of each cleaned order line for those surrogate
keys with left joins, so unmatched lines stay (with NULL keys) and repeated
dimension keys multiply lines, exactly as the star schema defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import reconcile
from strata.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, splittable_left_join
from strata.operators.keys import bucket_bounds, with_surrogate_key
from strata.operators.numbering import number_rows, store_ordered
from strata.operators.ranking import current_rows
from strata.operators.storage import materialize

DIM_CUSTOMER_ORDER = ["crm_key_1", "erp_key_1", "erp_key_2", "birth_date", "gender", "country"]
DIM_PRODUCT_ORDER = ["crm_key_2", "crm_key_1"]

FACT_COLUMNS = [
    "order_number",
    "customer_key",
    "product_key",
    "order_date",
    "ship_date",
    "due_date",
    "revenue",
    "quantity_sold",
    "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering.

    Each silver customer joins every demographic and location row carrying
    its number; several matches multiply rows, none leave NULLs.  The left
    joins are written so that a number carried by very many ERP rows can be
    split across tasks.
    """
    c = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"
    )
    d = demographics.select(
        F.col("cid").alias("__d_cid"), F.col("cid_clean").alias("__d_num"), F.col("bdate").alias("__d_bdate"),
        F.col("gen").alias("__d_gen"),
    )
    loc = locations.select(
        F.col("cid").alias("__l_cid"), F.col("cid_clean").alias("__l_num"), F.col("cntry").alias("__l_cntry")
    )
    joined = splittable_left_join(splittable_left_join(c, d, "cst_id", "__d_num"), loc, "cst_id", "__l_num")
    return joined.select(
        F.col("cst_id").alias("crm_key_1"),
        F.col("cst_key").alias("crm_key_2"),
        F.col("__d_cid").alias("erp_key_1"),
        F.col("__l_cid").alias("erp_key_2"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        reconcile(F.col("cst_gndr"), F.col("__d_gen")).alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("__d_bdate").alias("birth_date"),
        F.col("__l_cntry").alias("country"),
    )


def dim_customer(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    *,
    stage: bool = True,
) -> DataFrame:
    """The customer dimension with ``surrogate_key`` 1..N.

    Keys follow crm_key_1, erp_key_1, erp_key_2, birth_date, gender, country
    (ascending, NULLs last).  With ``stage`` the joined rows are written to
    the checkpoint folder once before numbering, which reads them twice.
    """
    return numbered_dimension(customer_rows(customers, demographics, locations), DIM_CUSTOMER_ORDER, "dim_customer_rows", stage=stage)[0]


def _preferred_per_number(rows: DataFrame, number: str, preference: list, values: list[str]) -> DataFrame:
    """One row per customer number: the first by ``preference``, plus the count of candidates.

    ``preference`` is a list of columns compared in turn, each preceded by
    its NULL flag so NULLs come last.  The minimum over that struct is a
    partial aggregate, so a number carried by very many rows is reduced
    before the shuffle.
    """
    keyed = []
    for i, c in enumerate(preference):
        keyed += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    pick = F.min(F.struct(*keyed, *[F.col(v).alias(v) for v in values])).alias("__pick")
    reduced = rows.filter(F.col(number).isNotNull()).groupBy(number).agg(pick, F.count(F.lit(1)).alias("__matches"))
    return reduced.select(number, "__matches", *[F.col(f"__pick.{v}").alias(v) for v in values])


def deduplicated_customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One dimension row per silver customer, for reports that must not fan out.

    Of the demographic rows carrying a customer's number, the one with a
    birth date, then with a gender, then the smallest ERP id, earliest birth
    date and first gender is kept; of the location rows, the one with a
    country, then the smallest ERP id and first country.  Gender is
    reconciled as in the full dimension.  The counts of candidate rows are
    kept, so a reader can see where a choice was made.
    """
    d = _preferred_per_number(
        demographics,
        "cid_clean",
        [F.col("bdate").isNull(), F.col("gen").isNull(), F.col("cid"), F.col("bdate"), F.col("gen")],
        ["cid", "bdate", "gen"],
    )
    loc = _preferred_per_number(
        locations, "cid_clean", [F.col("cntry").isNull(), F.col("cid"), F.col("cntry")], ["cid", "cntry"]
    )
    d = d.select(
        F.col("cid_clean").alias("__d_num"), F.col("__matches").alias("demographic_matches"),
        F.col("cid").alias("__d_cid"), F.col("bdate").alias("__d_bdate"), F.col("gen").alias("__d_gen"),
    )
    loc = loc.select(
        F.col("cid_clean").alias("__l_num"), F.col("__matches").alias("location_matches"),
        F.col("cid").alias("__l_cid"), F.col("cntry").alias("__l_cntry"),
    )
    c = customers.filter(F.col("cst_id").isNotNull())
    joined = c.join(d, c["cst_id"] == d["__d_num"], "left").join(loc, c["cst_id"] == loc["__l_num"], "left")
    return joined.select(
        F.col("cst_id").alias("crm_key_1"),
        F.col("cst_key").alias("crm_key_2"),
        F.col("__d_cid").alias("erp_key_1"),
        F.col("__l_cid").alias("erp_key_2"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        reconcile(F.col("cst_gndr"), F.col("__d_gen")).alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("__d_bdate").alias("birth_date"),
        F.col("__l_cntry").alias("country"),
        F.coalesce(F.col("demographic_matches"), F.lit(0)).cast("bigint").alias("demographic_matches"),
        F.coalesce(F.col("location_matches"), F.lit(0)).cast("bigint").alias("location_matches"),
    )


def dim_customer_deduplicated(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, *, stage: bool = True
) -> DataFrame:
    """Customer dimension with one row per CRM customer, ``surrogate_key`` 1..N by customer id."""
    rows = deduplicated_customer_rows(customers, demographics, locations)
    return numbered_dimension(rows, ["crm_key_1"], "dim_customer_deduplicated_rows", stage=stage)[0]


def numbered_dimension(rows: DataFrame, order: list[str], name: str, *, stage: bool = True) -> tuple[DataFrame, int]:
    """Number dimension rows 1..N and return them with N.

    With ``stage`` the rows are written to the checkpoint folder, so the joins
    run once, and numbered by stored range partitions: the plan is the same
    at every size.  The stored rows carry a row id, used as the last
    tie-break: rows equal on every ordering column are then still spread over
    partitions, however many there are.
    """
    columns = rows.columns
    if stage:
        rows = materialize(rows.withColumn("__row_id", F.monotonically_increasing_id()), name)
        ordered = store_ordered(rows, [F.col(c).asc_nulls_last() for c in [*order, "__row_id"]], f"{name}_ordered")
        numbered = number_rows(ordered, "__before").withColumn("surrogate_key", (F.col("__before") + 1).cast("bigint"))
        return numbered.select("surrogate_key", *columns), rows.count()
    total = rows.count()
    bounds = bucket_bounds(rows, order, total=total)
    numbered = with_surrogate_key(rows, order, bounds=bounds)
    return numbered.select("surrogate_key", *columns), total


def product_rows(
    products: DataFrame,
    categories: DataFrame,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Product dimension rows before numbering: current versions with category attributes."""
    current = current_rows(products, ["prd_key"], "prd_end_dt").alias("p")
    cats = broadcast_if_small(
        categories.select("id", "cat", "subcat", "maintenance"), max_broadcast_rows
    ).alias("g")
    joined = current.join(cats, F.col("g.id") == F.col("p.prd_cat"), "left")
    return joined.select(
        F.col("p.prd_id").alias("crm_key_1"),
        F.col("p.prd_key").alias("crm_key_2"),
        F.col("p.prd_clean_key").alias("crm_key_3"),
        F.col("p.prd_nm").alias("name"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("line"),
        F.col("p.prd_start_dt").alias("start_date"),
        F.col("p.prd_cat").alias("category_key"),
        F.col("g.cat").alias("category_name"),
        F.col("g.subcat").alias("subcategory_name"),
        F.col("g.maintenance").alias("category_maintenance"),
    )


def dim_product(products: DataFrame, categories: DataFrame, *, stage: bool = True) -> DataFrame:
    """The product dimension with ``surrogate_key`` 1..N in order of crm_key_2, crm_key_1."""
    return numbered_dimension(product_rows(products, categories), DIM_PRODUCT_ORDER, "dim_product_rows", stage=stage)[0]


def fact_sales(
    sales: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    customer_rows_count: int | None = None,
    product_rows_count: int | None = None,
) -> DataFrame:
    """Cleaned order lines carrying customer and product surrogate keys.

    Only the two key columns of each dimension are joined.  A dimension
    projection is broadcast when its row count is proven small (given, or
    checked with a bounded count); otherwise the join shuffles and adaptive
    execution splits partitions of hot keys.
    """
    cust = _sized_broadcast(
        dim_customer_df.select(
            F.col("crm_key_1").alias("__ck"), F.col("surrogate_key").alias("customer_key")
        ),
        customer_rows_count,
        max_broadcast_rows,
    )
    prod = _sized_broadcast(
        dim_product_df.select(
            F.col("crm_key_3").alias("__pk"), F.col("surrogate_key").alias("product_key")
        ),
        product_rows_count,
        max_broadcast_rows,
    )
    joined = sales.join(cust, sales["sls_cust_id"] == cust["__ck"], "left").join(
        prod, sales["sls_prd_key"] == prod["__pk"], "left"
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("revenue"),
        F.col("sls_quantity").alias("quantity_sold"),
        F.col("sls_price").alias("price"),
    )


def _sized_broadcast(df: DataFrame, rows: int | None, max_rows: int) -> DataFrame:
    if rows is None:
        return broadcast_if_small(df, max_rows)
    return F.broadcast(df) if rows <= max_rows else df
