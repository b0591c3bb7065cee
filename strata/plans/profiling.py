"""Profiling queries over the raw extracts.

These explore how dirty the extracts are before cleaning: repeated and
missing keys, badly shaped dates, invalid costs and measures, unknown
references and the value domains of code columns.  Most read the raw tables
as delivered; the reference lookups compare against silver customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ISO_DATE_SHAPE, parse_compact_date, parse_iso_date
from strata.functions.measures import repair_measures, repair_sign
from strata.functions.numbers import INTEGER_TEXT, SIGNED_INTEGER_TEXT
from strata.functions.text import trim_spaces
from strata.operators.joins import duplicate_key_rows, null_aware_not_in
from strata.operators.profile import (
    any_fails_pattern,
    any_length_differs,
    any_negative,
    domain,
    rate,
)
from strata.plans.silver import demographic_number, location_number

MEASURES = ["sls_sales", "sls_quantity", "sls_price"]
SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose non-NULL cst_id occurs on two or more rows."""
    return duplicate_key_rows(customers, ["cst_id"])


def null_customer_ids(customers: DataFrame) -> DataFrame:
    """Raw customer rows with a missing cst_id."""
    return customers.filter(F.col("cst_id").isNull())


def customer_date_format(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose create date is not shaped yyyy-MM-dd."""
    return customers.filter(any_fails_pattern(["cst_create_date"], ISO_DATE_SHAPE))


def product_versions(products: DataFrame) -> DataFrame:
    """Raw product rows whose exact prd_key occurs on two or more rows."""
    return duplicate_key_rows(products, ["prd_key"])


def product_date_format(products: DataFrame) -> DataFrame:
    """Raw product rows whose start or end date is not shaped yyyy-MM-dd."""
    return products.filter(any_fails_pattern(["prd_start_dt", "prd_end_dt"], ISO_DATE_SHAPE))


def inverted_range_pct(products: DataFrame) -> DataFrame:
    """Percentage of raw product rows whose parsed end precedes the parsed start."""
    inverted = parse_iso_date("prd_end_dt") < parse_iso_date("prd_start_dt")
    return rate(products, inverted, scale=100.0, name="pct")


def invalid_cost(products: DataFrame) -> DataFrame:
    """Raw cost texts that are not 32-bit integer text or are negative."""
    t = trim_spaces("prd_cost")
    as_int = F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
    bad = F.col("prd_cost").isNotNull() & (as_int.isNull() | (as_int < 0))
    return products.filter(bad).select("prd_cost")


def unknown_product_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct raw sales product keys equal to no raw product key suffix (NOT IN semantics)."""
    suffixes = products.select(
        F.col("prd_key").substr(F.lit(7), F.lit(2147483647)).alias("suffix")
    )
    keys = sales.select("sls_prd_key").filter(F.col("sls_prd_key").isNotNull()).distinct()
    return null_aware_not_in(keys, "sls_prd_key", suffixes, "suffix")


def negative_measures(sales: DataFrame) -> DataFrame:
    """The three raw measures of lines where any is negative."""
    return sales.filter(any_negative(MEASURES)).select(*MEASURES)


def inconsistent_measures(sales: DataFrame) -> DataFrame:
    """The three raw measures of lines with a missing measure or |total| != |qty| x |price|."""
    s = F.abs(F.col("sls_sales").cast("bigint"))
    q = F.abs(F.col("sls_quantity").cast("bigint"))
    p = F.abs(F.col("sls_price").cast("bigint"))
    missing = F.col("sls_sales").isNull() | F.col("sls_quantity").isNull() | F.col("sls_price").isNull()
    return sales.filter(missing | (s != q * p)).select(*MEASURES)


def sales_date_length(sales: DataFrame) -> DataFrame:
    """The three raw date texts of lines where any is not 8 characters long."""
    return sales.filter(any_length_differs(SALES_DATES, 8)).select(*SALES_DATES)


def date_sequence(sales: DataFrame) -> DataFrame:
    """Raw date texts of 8-character lines whose order > ship or ship > due."""
    all_eight = (
        (F.length("sls_order_dt") == 8) & (F.length("sls_ship_dt") == 8) & (F.length("sls_due_dt") == 8)
    )
    o, s, d = (parse_compact_date(c) for c in SALES_DATES)
    out_of_order = F.coalesce(o > s, F.lit(False)) | F.coalesce(s > d, F.lit(False))
    return sales.filter(F.when(all_eight, out_of_order).otherwise(F.lit(False))).select(*SALES_DATES)


def birth_date_format(demographics: DataFrame) -> DataFrame:
    """Raw birth date texts not shaped yyyy-MM-dd."""
    return demographics.filter(any_fails_pattern(["bdate"], ISO_DATE_SHAPE)).select("bdate")


def unknown_demographic_ids(demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Derived demographic customer numbers that are no silver cst_id, one per raw row."""
    numbers = demographics.select(demographic_number(F.col("cid")).alias("cid_clean")).filter(
        F.col("cid_clean").isNotNull()
    )
    return null_aware_not_in(numbers, "cid_clean", silver_customers, "cst_id")


def unknown_location_ids(locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Derived location customer numbers that are no silver cst_id, one per raw row."""
    numbers = locations.select(location_number(F.col("cid")).alias("cid_clean")).filter(
        F.col("cid_clean").isNotNull()
    )
    return null_aware_not_in(numbers, "cid_clean", silver_customers, "cst_id")


def unused_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category ids that no raw, untrimmed product key encodes."""
    encoded = products.select(
        F.regexp_replace(F.substring("prd_key", 1, 5), r"^([^-]*)-", "$1_").alias("code")
    )
    ids = categories.select("id").filter(F.col("id").isNotNull())
    return null_aware_not_in(ids, "id", encoded, "code")


def gender_domain(demographics: DataFrame) -> DataFrame:
    """Distinct raw gen values, NULL included."""
    return domain(demographics, "gen")


def country_domain(locations: DataFrame) -> DataFrame:
    """Distinct raw cntry values, NULL included."""
    return domain(locations, "cntry")


def category_domain(categories: DataFrame) -> DataFrame:
    """Distinct raw cat values, NULL included."""
    return domain(categories, "cat")


def maintenance_domain(categories: DataFrame) -> DataFrame:
    """Distinct raw maintenance values, NULL included."""
    return domain(categories, "maintenance")


def gender_conflicts(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Customer/demographic pairs whose genders are both present and differ."""
    c = silver_customers.select("cst_id", "cst_gndr").filter(F.col("cst_gndr").isNotNull())
    d = silver_demographics.select("cid", "cid_clean", "gen").filter(F.col("gen").isNotNull())
    joined = c.join(d, c["cst_id"] == d["cid_clean"], "inner")
    return joined.filter(F.col("cst_gndr") != F.col("gen")).select("cst_id", "cst_gndr", "cid", "gen")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each raw table: rows, NULLs, blanks, padded, distinct values, max length.

    Every table is turned into rows of (column, value), and the values are
    grouped once.  Each statistic, the exact distinct count included, comes from
    the groups, so a value that fills a column costs one row after the scan.
    """
    columns = [(t, f.name, f.dataType.simpleString() == "string") for t, df in tables.items() for f in df.schema]
    cells = [
        df.select([F.col(c).cast("string") for c in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .select(F.lit(table).alias("table_name"), "column_name", "value")
        for table, df in tables.items()
    ]
    values = reduce(DataFrame.union, cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    blank = F.trim(value, F.lit(" ")) == ""
    padded = ~blank & (F.startswith(value, F.lit(" ")) | F.endswith(value, F.lit(" ")))
    stats = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        F.sum(F.when(padded, F.col("n"))).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    # An empty table has no values, but its columns are listed.
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return listed.join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        count("rows").alias("rows"),
        count("nulls").alias("nulls"),
        F.when(F.col("is_text"), count("blanks")).alias("blanks"),
        F.when(F.col("is_text"), count("padded")).alias("padded"),
        count("distinct_values").alias("distinct_values"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def customer_key_crosswalk(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Every raw customer key form mapped to its customer number, flagged if unknown to the CRM.

    One row per distinct (source, raw_key) with the raw row count; the four
    key sources are unioned and aggregated in one shuffle, then checked
    against the distinct CRM ids with a left join.
    """
    from strata.plans.silver import CUSTOMER_KEY_PREFIX

    forms = (
        customers.select(
            F.lit("crm_id").alias("source"),
            F.col("cst_id").cast("string").alias("raw_key"),
            F.col("cst_id").cast("bigint").alias("number"),
        )
        .unionByName(
            customers.select(
                F.lit("crm_key").alias("source"),
                F.col("cst_key").alias("raw_key"),
                _prefixed_bigint(F.col("cst_key"), CUSTOMER_KEY_PREFIX).alias("number"),
            )
        )
        .unionByName(
            demographics.select(
                F.lit("erp_demographics").alias("source"),
                F.col("cid").alias("raw_key"),
                demographic_number(F.col("cid")).cast("bigint").alias("number"),
            )
        )
        .unionByName(
            locations.select(
                F.lit("erp_location").alias("source"),
                F.col("cid").alias("raw_key"),
                location_number(F.col("cid")).cast("bigint").alias("number"),
            )
        )
    )
    keys = (
        forms.filter(F.col("raw_key").isNotNull())
        .groupBy("source", "raw_key")
        .agg(F.max("number").alias("number"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    crm_ids = (
        customers.select(F.col("cst_id").cast("bigint").alias("__id"))
        .filter(F.col("__id").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    joined = keys.join(crm_ids, keys["number"] == crm_ids["__id"], "left")
    return joined.select(
        "source", "raw_key", "number", "rows", F.coalesce(F.col("__hit"), F.lit(False)).alias("in_crm")
    )


def _prefixed_bigint(c, prefix_regex: str):
    rest = F.regexp_replace(c, prefix_regex, "")
    return F.when(rest.rlike(SIGNED_INTEGER_TEXT), rest.try_cast("bigint"))


def silver_row_reconciliation(raw: dict[str, DataFrame], silver_frames: dict[str, DataFrame]) -> DataFrame:
    """Raw rows against silver rows per table, with the reasons rows were dropped.

    Only customers lose rows: those with a NULL id, and older rows of a
    repeated id (superseded).  Every other silver table keeps each raw row.
    One aggregate per table; nothing is collected.
    """
    parts = []
    for table, raw_df in raw.items():
        counts = raw_df.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
        silver_rows = silver_frames[table].agg(F.count(F.lit(1)).cast("bigint")).scalar()
        if table == "crm_cust_info":
            null_keys = raw_df.agg(F.count_if(F.col("cst_id").isNull()).cast("bigint")).scalar()
        else:
            null_keys = F.lit(0).cast("bigint")
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                "raw_rows",
                silver_rows.alias("silver_rows"),
                null_keys.alias("dropped_null_key"),
                (F.col("raw_rows") - silver_rows - null_keys).alias("dropped_superseded"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_sales_imputation_audit(sales: DataFrame) -> DataFrame:
    """Per measure, what the silver repair did to the raw sales lines.

    One row each for ``sales``, ``quantity`` and ``price``:

    * ``lines``: all lines;
    * ``missing``: raw value unusable (NULL, or without a 32-bit absolute value);
    * ``negated``: raw value below zero, so silver keeps its absolute value;
    * ``filled``: missing, but derived in silver from the other two measures;
    * ``unfilled``: still NULL in silver;
    * ``filled_consistent``: filled lines whose silver sales equal quantity
      times price (the fill of a factor is exact by construction; the fill of
      a total is the product unless it overflowed).

    The line-level repair is the one silver uses.  All counts come from one
    scan and one global aggregate (partial counts per task, a single row to
    combine), and that row is unpivoted into the three measure rows.
    """
    fixed = sales.select(
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"),
        F.col("sls_price").alias("raw_price"),
        repair_sign("sls_sales").alias("fixed_sales"),
        repair_sign("sls_quantity").alias("fixed_quantity"),
        repair_sign("sls_price").alias("fixed_price"),
    )
    sales_, quantity, price = repair_measures("raw_sales", "raw_quantity", "raw_price")
    repaired = fixed.select(
        "*", sales_.alias("silver_sales"), quantity.alias("silver_quantity"), price.alias("silver_price")
    )
    consistent = F.col("silver_sales").cast("bigint") == (
        F.col("silver_quantity").cast("bigint") * F.col("silver_price").cast("bigint")
    )
    measures = ["sales", "quantity", "price"]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("lines")]
    for m in measures:
        raw_m, fixed_m, silver_m = F.col(f"raw_{m}"), F.col(f"fixed_{m}"), F.col(f"silver_{m}")
        filled = fixed_m.isNull() & silver_m.isNotNull()
        aggs += [
            F.count_if(fixed_m.isNull()).cast("bigint").alias(f"{m}_missing"),
            F.count_if(raw_m < 0).cast("bigint").alias(f"{m}_negated"),
            F.count_if(filled).cast("bigint").alias(f"{m}_filled"),
            F.count_if(silver_m.isNull()).cast("bigint").alias(f"{m}_unfilled"),
            F.count_if(filled & consistent).cast("bigint").alias(f"{m}_filled_consistent"),
        ]
    totals = repaired.agg(*aggs)
    fields = ["missing", "negated", "filled", "unfilled", "filled_consistent"]
    rows = ", ".join(f"'{m}', lines, " + ", ".join(f"{m}_{f}" for f in fields) for m in measures)
    return totals.selectExpr(
        f"stack({len(measures)}, {rows}) AS (measure, lines, {', '.join(fields)})"
    )
