"""The warehouse's data tests: 30 tests grouped into 18 checks.

Every check returns its violations as a DataFrame and passes when it returns
no rows.  Checks built from the generic tests share the shape
``(test, column, value, n)``; the custom checks return the offending rows.
:func:`data_test_report` counts the violations of all checks into one
verdict row per check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.checks import (
    Check,
    accepted,
    check_report,
    not_null,
    references,
    run_suite,
    unique,
)
from strata.operators.profile import any_negative
from strata.operators.storage import materialize
from strata.plans.warehouse import Gold

Layers = Gold

# Accepted labels of the silver code columns.
MARITAL_LABELS = ["Single", "Married"]
GENDER_LABELS = ["Male", "Female"]
PRODUCT_LINE_LABELS = ["Mountain", "Road", "Other sales", "Touring"]
MAINTENANCE_LABELS = ["Yes", "No"]
# Country spellings (upper case) that must not survive cleaning.
FORBIDDEN_COUNTRIES = ["UNITED STATES OF AMERICA", "USA", "US", "DEUTSCHLAND", "DE"]
CUSTOMER_KEYS = ["surrogate_key", "crm_key_1", "crm_key_2", "erp_key_1", "erp_key_2"]
# A category code: two capitals, underscore, two capitals, nothing after.
CATEGORY_ID_PATTERN = r"^[A-Z]{2}_[A-Z]{2}\z"
# Largest share of product versions allowed to lack a category.
MAX_UNCATEGORISED_SHARE = 0.10


def check_customer_keys(g: Layers) -> DataFrame:
    """cst_id of silver customers is never NULL and never repeated."""
    c = g.silver["crm_cust_info"]
    return run_suite([not_null(c, "cst_id"), unique(c, "cst_id")])


def check_customer_codes(g: Layers) -> DataFrame:
    """Marital status and gender of silver customers hold only their labels."""
    c = g.silver["crm_cust_info"]
    return run_suite(
        [
            accepted(c, "cst_marital_status", MARITAL_LABELS),
            accepted(c, "cst_gndr", GENDER_LABELS),
        ]
    )


def check_product_line_values(g: Layers) -> DataFrame:
    """The product line of silver products holds only its four labels."""
    return accepted(g.silver["crm_prd_info"], "prd_line", PRODUCT_LINE_LABELS)


def check_sales_references(g: Layers) -> DataFrame:
    """Every sales line's product key and customer id exists in silver."""
    s = g.silver["crm_sales_details"]
    return run_suite(
        [
            references(s, "sls_prd_key", g.silver["crm_prd_info"], "prd_clean_key"),
            references(s, "sls_cust_id", g.silver["crm_cust_info"], "cst_id"),
        ]
    )


def check_demographics(g: Layers) -> DataFrame:
    """Demographic gender is Male or Female; every derived number is a silver customer."""
    d = g.silver["erp_cust_az12"]
    return run_suite(
        [
            accepted(d, "gen", GENDER_LABELS),
            references(d, "cid_clean", g.silver["crm_cust_info"], "cst_id"),
        ]
    )


def check_location_references(g: Layers) -> DataFrame:
    """Every derived location customer number is a silver customer."""
    return references(g.silver["erp_loc_a101"], "cid_clean", g.silver["crm_cust_info"], "cst_id")


def check_maintenance_values(g: Layers) -> DataFrame:
    """The category maintenance flag is exactly Yes or No."""
    return accepted(g.silver["erp_px_cat_g1v2"], "maintenance", MAINTENANCE_LABELS)


def check_dim_customer_keys(g: Layers) -> DataFrame:
    """Surrogate and source keys of dim_customer present; surrogate and CRM key unique."""
    dc = g.dim_customer
    return run_suite([not_null(dc, *CUSTOMER_KEYS), unique(dc, "surrogate_key"), unique(dc, "crm_key_2")])


def check_dim_product_keys(g: Layers) -> DataFrame:
    """The dim_product surrogate key is present and unique."""
    dp = g.dim_product
    return run_suite([not_null(dp, "surrogate_key"), unique(dp, "surrogate_key")])


def check_fact_keys(g: Layers) -> DataFrame:
    """Every fact line carries a customer key and a product key."""
    return not_null(g.fact_sales, "customer_key", "product_key")


def check_single_open_version(g: Layers) -> DataFrame:
    """Product keys (raw text) with more than one open version."""
    p = g.silver["crm_prd_info"]
    return (
        p.filter(F.col("prd_end_dt").isNull())
        .groupBy("prd_key")
        .agg(F.count(F.lit(1)).alias("null_end_date_count"))
        .filter(F.col("null_end_date_count") > 1)
    )


def check_nonnegative_cost(g: Layers) -> DataFrame:
    """Silver product versions with a negative cost."""
    return g.silver["crm_prd_info"].filter(F.col("prd_cost") < 0)


def check_product_date_order(g: Layers) -> DataFrame:
    """Start and end of silver product versions that end before they start."""
    p = g.silver["crm_prd_info"]
    return p.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select("prd_start_dt", "prd_end_dt")


def check_duplicate_order_lines(g: Layers) -> DataFrame:
    """Every line of an order that repeats a (customer, product) pair.

    NULL customer ids count as equal (null-safe grouping).  The offending
    order numbers are a small aggregate; the lines are found with a semi
    join, which adaptive execution splits when one order is very large.
    """
    s = g.silver["crm_sales_details"]
    offending = (
        s.groupBy("sls_ord_num", "sls_cust_id", "sls_prd_key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select("sls_ord_num")
        .distinct()
    )
    return s.join(offending, s["sls_ord_num"].eqNullSafe(offending["sls_ord_num"]), "left_semi")


def check_nonnegative_measures(g: Layers) -> DataFrame:
    """Silver sales lines with a negative measure."""
    return g.silver["crm_sales_details"].filter(
        any_negative(["sls_sales", "sls_quantity", "sls_price"])
    )


def check_country_names(g: Layers) -> DataFrame:
    """Distinct silver countries still spelled as a raw US or German variant."""
    loc = g.silver["erp_loc_a101"]
    return loc.filter(F.upper(F.col("cntry")).isin(*FORBIDDEN_COUNTRIES)).select("cntry").distinct()


def check_category_id_pattern(g: Layers) -> DataFrame:
    """Category ids that are not two capitals, underscore, two capitals."""
    cats = g.silver["erp_px_cat_g1v2"]
    return cats.filter(F.col("id").isNotNull() & ~F.col("id").rlike(CATEGORY_ID_PATTERN)).select("id")


def check_category_coverage(g: Layers) -> DataFrame:
    """One row with the uncategorised share of product versions, when above 10%."""
    p = g.silver["crm_prd_info"].select("prd_cat")
    ids = g.silver["erp_px_cat_g1v2"].select(F.col("id").alias("__id")).filter(F.col("__id").isNotNull())
    known = ids.distinct().withColumn("__hit", F.lit(1))
    joined = p.join(known, p["prd_cat"] == known["__id"], "left")
    share = joined.agg(
        F.avg(F.when(F.col("__hit").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))).alias("null_proportion")
    )
    return share.filter(F.col("null_proportion") > F.lit(MAX_UNCATEGORISED_SHARE))


# name -> (relation tested, severity, builder)
CHECKS: dict[str, tuple[str, str, Callable[[Layers], DataFrame]]] = {
    "check_customer_keys": ("crm_cust_info", "error", check_customer_keys),
    "check_customer_codes": ("crm_cust_info", "error", check_customer_codes),
    "check_product_line_values": ("crm_prd_info", "error", check_product_line_values),
    "check_sales_references": ("crm_sales_details", "error", check_sales_references),
    "check_demographics": ("erp_cust_az12", "error", check_demographics),
    "check_location_references": ("erp_loc_a101", "error", check_location_references),
    "check_maintenance_values": ("erp_px_cat_g1v2", "error", check_maintenance_values),
    "check_dim_customer_keys": ("dim_customer", "error", check_dim_customer_keys),
    "check_dim_product_keys": ("dim_product", "error", check_dim_product_keys),
    "check_fact_keys": ("fact_sales", "error", check_fact_keys),
    "check_single_open_version": ("crm_prd_info", "error", check_single_open_version),
    "check_nonnegative_cost": ("crm_prd_info", "error", check_nonnegative_cost),
    "check_product_date_order": ("crm_prd_info", "error", check_product_date_order),
    "check_duplicate_order_lines": ("crm_sales_details", "error", check_duplicate_order_lines),
    "check_nonnegative_measures": ("crm_sales_details", "error", check_nonnegative_measures),
    "check_country_names": ("erp_loc_a101", "error", check_country_names),
    "check_category_id_pattern": ("erp_px_cat_g1v2", "error", check_category_id_pattern),
    "check_category_coverage": ("erp_px_cat_g1v2", "warn", check_category_coverage),
}


def data_test_report(g: Layers) -> DataFrame:
    """One verdict per check: check, relation, severity, failures, status.

    The keys of both dimensions are stored first, since several tests read
    them; the fact is read once.
    """
    g = Gold(
        g.silver,
        dim_customer=materialize(g.dim_customer.select(*CUSTOMER_KEYS), "tested_customer_keys"),
        dim_product=materialize(g.dim_product.select("surrogate_key"), "tested_product_keys"),
        fact_sales=g.fact_sales,
    )
    checks = [
        Check(name=name, relation=rel, severity=sev, build=(lambda b=build: b(g)))
        for name, (rel, sev, build) in CHECKS.items()
    ]
    return check_report(checks)
