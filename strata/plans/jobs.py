"""Runnable jobs: each takes a SparkSession and a folder of raw extracts.

Every function reads the six raw tables (``<folder>/<table>.parquet``),
builds the layers it needs and returns the result as a lazy DataFrame.
These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import data_tests, orders, profiling, reports, silver
from strata.plans.warehouse import Gold, gold_from_silver, raw_tables, silver_tables

# ---------------------------------------------------------------- silver


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_customers(raw_tables(spark, folder)["crm_cust_info"])


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_products(raw_tables(spark, folder)["crm_prd_info"])


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_sales(raw_tables(spark, folder)["crm_sales_details"])


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_demographics(raw_tables(spark, folder)["erp_cust_az12"])


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_locations(raw_tables(spark, folder)["erp_loc_a101"])


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_categories(raw_tables(spark, folder)["erp_px_cat_g1v2"])


# ------------------------------------------------------------------ gold


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import gold

    s = silver_tables(spark, folder)
    return gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_customer_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import gold

    s = silver_tables(spark, folder)
    return gold.dim_customer_deduplicated(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import gold

    s = silver_tables(spark, folder)
    return gold.dim_product(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return gold_from_silver(silver_tables(spark, folder)).fact_sales


# --------------------------------------------------------------- reports


def revenue_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    # Few lines are multiplied by repeated dimension keys, and silver is counted without joins.
    lines = g.silver["crm_sales_details"].count()
    return reports.revenue_by_month_category(g.fact_sales, g.dim_product, g.small_products(), fact_rows=lines)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.revenue_by_country(g.fact_sales, g.dim_customer, g.small_customers())


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.top_products_by_revenue(g.fact_sales, g.dim_product)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.customer_order_summary(g.fact_sales, g.dim_customer)


def order_fulfillment_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_fulfillment_days(silver_sales(spark, folder))


def fact_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.fact_fanout_audit(g.silver["crm_sales_details"], g.fact_sales)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(silver_sales(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.approx_price_quantiles(g.fact_sales, g.dim_product, small_dim=g.small_products())


def fact_sales_version_at_order(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return reports.fact_sales_version_at_order(s["crm_sales_details"], s["crm_prd_info"])


def current_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_product_versions(silver_products(spark, folder))


# ------------------------------------------------------------ data tests


def _layers(spark: SparkSession, folder: str) -> Gold:
    return gold_from_silver(silver_tables(spark, folder))


def check_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """cst_id of silver customers is never NULL and never repeated."""
    return data_tests.check_customer_keys(_layers(spark, folder))


def check_customer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Marital status and gender of silver customers hold only their labels."""
    return data_tests.check_customer_codes(_layers(spark, folder))


def check_product_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """The product line of silver products holds only its four labels."""
    return data_tests.check_product_line_values(_layers(spark, folder))


def check_sales_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line's product key and customer id exists in silver."""
    return data_tests.check_sales_references(_layers(spark, folder))


def check_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic gender is Male or Female; every derived number is a silver customer."""
    return data_tests.check_demographics(_layers(spark, folder))


def check_location_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every derived location customer number is a silver customer."""
    return data_tests.check_location_references(_layers(spark, folder))


def check_maintenance_values(spark: SparkSession, folder: str) -> DataFrame:
    """The category maintenance flag is exactly Yes or No."""
    return data_tests.check_maintenance_values(_layers(spark, folder))


def check_dim_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate and source keys of dim_customer present; surrogate and CRM key unique."""
    return data_tests.check_dim_customer_keys(_layers(spark, folder))


def check_dim_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The dim_product surrogate key is present and unique."""
    return data_tests.check_dim_product_keys(_layers(spark, folder))


def check_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact line carries a customer key and a product key."""
    return data_tests.check_fact_keys(_layers(spark, folder))


def check_single_open_version(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys (raw text) with more than one open version."""
    return data_tests.check_single_open_version(_layers(spark, folder))


def check_nonnegative_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product versions with a negative cost."""
    return data_tests.check_nonnegative_cost(_layers(spark, folder))


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end of silver product versions that end before they start."""
    return data_tests.check_product_date_order(_layers(spark, folder))


def check_duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of an order that repeats a (customer, product) pair.

NULL customer ids count as equal (null-safe grouping).  The offending
order numbers are a small aggregate; the lines are found with a semi
join, which adaptive execution splits when one order is very large."""
    return data_tests.check_duplicate_order_lines(_layers(spark, folder))


def check_nonnegative_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales lines with a negative measure."""
    return data_tests.check_nonnegative_measures(_layers(spark, folder))


def check_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver countries still spelled as a raw US or German variant."""
    return data_tests.check_country_names(_layers(spark, folder))


def check_category_id_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids that are not two capitals, underscore, two capitals."""
    return data_tests.check_category_id_pattern(_layers(spark, folder))


def check_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the uncategorised share of product versions, when above 10%."""
    return data_tests.check_category_coverage(_layers(spark, folder))


def data_test_report(spark: SparkSession, folder: str) -> DataFrame:
    from strata.operators.storage import materialize

    s = {name: materialize(df, f"silver_{name}") for name, df in silver_tables(spark, folder).items()}
    return data_tests.data_test_report(gold_from_silver(s))


# -------------------------------------------------------------- profiles


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return raw_tables(spark, folder)[table]


def profile_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_customers(_raw(spark, folder, "crm_cust_info"))


def profile_null_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_customer_ids(_raw(spark, folder, "crm_cust_info"))


def profile_customer_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.customer_date_format(_raw(spark, folder, "crm_cust_info"))


def profile_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_versions(_raw(spark, folder, "crm_prd_info"))


def profile_product_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_date_format(_raw(spark, folder, "crm_prd_info"))


def profile_inverted_range_pct(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.inverted_range_pct(_raw(spark, folder, "crm_prd_info"))


def profile_invalid_cost(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.invalid_cost(_raw(spark, folder, "crm_prd_info"))


def profile_unknown_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return profiling.unknown_product_keys(raw["crm_sales_details"], raw["crm_prd_info"])


def profile_negative_measures(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.negative_measures(_raw(spark, folder, "crm_sales_details"))


def profile_inconsistent_measures(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.inconsistent_measures(_raw(spark, folder, "crm_sales_details"))


def profile_sales_date_length(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sales_date_length(_raw(spark, folder, "crm_sales_details"))


def profile_date_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_sequence(_raw(spark, folder, "crm_sales_details"))


def profile_birth_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.birth_date_format(_raw(spark, folder, "erp_cust_az12"))


def profile_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.gender_domain(_raw(spark, folder, "erp_cust_az12"))


def profile_unknown_demographic_ids(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return profiling.unknown_demographic_ids(
        raw["erp_cust_az12"], silver.silver_customers(raw["crm_cust_info"])
    )


def profile_unknown_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return profiling.unknown_location_ids(
        raw["erp_loc_a101"], silver.silver_customers(raw["crm_cust_info"])
    )


def profile_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.country_domain(_raw(spark, folder, "erp_loc_a101"))


def profile_unused_categories(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return profiling.unused_categories(raw["erp_px_cat_g1v2"], raw["crm_prd_info"])


def profile_category_domain(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_domain(_raw(spark, folder, "erp_px_cat_g1v2"))


def profile_maintenance_domain(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.maintenance_domain(_raw(spark, folder, "erp_px_cat_g1v2"))


def profile_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return profiling.gender_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(raw_tables(spark, folder))


def customer_key_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return profiling.customer_key_crosswalk(raw["crm_cust_info"], raw["erp_cust_az12"], raw["erp_loc_a101"])


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tag silver sales lines and split them into accepted and quarantine tables."""
    from strata.operators.storage import lasting_path
    from strata.plans import quarantine

    s = silver_tables(spark, folder)
    tagged = quarantine.tag_reasons(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"])
    return quarantine.write_quarantine(tagged, lasting_path(spark, "sales_quarantine", folder))


# ------------------------------------------------------ warehouse refresh


def _warehouse_root(spark: SparkSession, folder: str) -> str:
    from strata.operators.storage import lasting_path

    return lasting_path(spark, "warehouse", folder)


def validate_raw_schemas(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import refresh

    return refresh.validate_raw_schemas(spark, folder)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import refresh

    return refresh.load_bronze(spark, folder, _warehouse_root(spark, folder))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import refresh

    root = _warehouse_root(spark, folder)
    refresh.load_bronze(spark, folder, root)
    return refresh.build_silver(spark, root)


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import refresh

    root = _warehouse_root(spark, folder)
    refresh.load_bronze(spark, folder, root)
    refresh.build_silver(spark, root)
    return refresh.publish_gold(spark, root)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    from strata.plans import refresh

    return refresh.refresh_warehouse(spark, folder, _warehouse_root(spark, folder))


def export_gold_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    from strata.operators.storage import lasting_path
    from strata.plans import refresh

    fact = gold_from_silver(silver_tables(spark, folder)).fact_sales
    return refresh.export_partitioned(fact, lasting_path(spark, "fact_sales_by_month", folder))


# -------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    from strata.operators.storage import lasting_path

    base = lasting_path(spark, name, folder)
    return f"{base}/table", f"{base}/checkpoint"


def stream_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw order lines through the silver cleaning into an appended table."""
    from strata.streaming import sales as streams

    sink, ckpt = _stream_paths(spark, "stream_silver_sales", folder)
    source = streams.read_sales_stream(spark, streams.table_glob(folder, "crm_sales_details"))
    streams.run(streams.start_silver_sales(source, sink, ckpt))
    return spark.read.parquet(sink)


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw order lines into fact rows against dimension snapshots taken before the start."""
    from strata.operators.storage import materialize
    from strata.streaming import sales as streams

    g = gold_from_silver(silver_tables(spark, folder))
    dc = materialize(g.dim_customer, "dim_customer_snapshot")
    dp = materialize(g.dim_product, "dim_product_snapshot")
    sink, ckpt = _stream_paths(spark, "stream_fact_sales", folder)
    source = streams.read_sales_stream(spark, streams.table_glob(folder, "crm_sales_details"))
    streams.run(streams.start_fact_sales(source, dc, dp, sink, ckpt))
    return spark.read.parquet(sink)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date revenue, units and lines maintained from streamed order lines."""
    from strata.streaming import sales as streams

    sink, ckpt = _stream_paths(spark, "stream_daily_revenue", folder)
    source = streams.read_sales_stream(spark, streams.table_glob(folder, "crm_sales_details"))
    streams.run(streams.start_daily_revenue(source, sink, ckpt))
    return streams.daily_revenue_table(spark, sink)


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-reason counts of streamed lines that would be quarantined."""
    from strata.operators.storage import materialize
    from strata.streaming import sales as streams

    s = silver_tables(spark, folder)
    customers = materialize(s["crm_cust_info"], "silver_customers_snapshot")
    products = materialize(s["crm_prd_info"], "silver_products_snapshot")
    sink, ckpt = _stream_paths(spark, "stream_quarantine_counts", folder)
    source = streams.read_sales_stream(spark, streams.table_glob(folder, "crm_sales_details"))
    streams.run(streams.start_quarantine_counts(source, customers, products, sink, ckpt))
    return streams.quarantine_count_table(spark, sink)


# ------------------------------------------------------------ diagnostics


def dimension_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys repeated in a dimension and the fact lines they multiply."""
    g = gold_from_silver(silver_tables(spark, folder))
    return reports.dimension_key_fanout(g.silver["crm_sales_details"], g.dim_customer, g.dim_product)


def silver_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against silver row counts per table, with drop reasons."""
    raw = raw_tables(spark, folder)
    return profiling.silver_row_reconciliation(raw, silver.build_silver_frames(raw))


def silver_sales_imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales measure: lines missing, negated, filled in by silver, still missing."""
    return profiling.silver_sales_imputation_audit(raw_tables(spark, folder)["crm_sales_details"])


# ------------------------------------------------- orders and customers


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer's attributes with its validity dates."""
    return silver.customer_history(raw_tables(spark, folder)["crm_cust_info"])


def consolidate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with repeats of an order, customer and product merged."""
    return orders.consolidate_order_lines(silver_sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in one order, with their lift."""
    return orders.products_bought_together(silver_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again later, and their revenue."""
    return orders.customer_cohort_retention(silver_sales(spark, folder))
