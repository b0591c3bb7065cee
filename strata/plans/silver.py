"""Silver models: one cleaned relation per raw extract.

Each model is a function from the raw DataFrame to the cleaned DataFrame.
Only the customer and product models shuffle (one window each); the others
are narrow projections that stay in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (
    decode,
    extract_int,
    normalize_synonyms,
    parse_compact_date,
    parse_int,
    parse_iso_date,
    repair_measures,
    trim_spaces,
)
from strata.operators.history import repair_validity
from strata.operators.ranking import latest_per_key

# CRM customer codes, matched case-insensitively after trimming.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CUSTOMER_GENDER = {"M": "Male", "F": "Female"}
# CRM product line codes, matched case-sensitively after trimming.
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Other sales", "T": "Touring"}
# ERP gender spellings (upper case) for each label.
ERP_GENDER = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}
# ERP country spellings (upper case) for each label.
COUNTRY = {"United States": ["USA", "UNITED STATES", "US"], "Germany": ["GERMANY", "DE"]}
# Prefix of ERP demographic ids: any run of NAS, then AW, then zeros.
DEMOGRAPHIC_ID_PREFIX = r"^(NAS)*AW0*"
# Prefix of ERP location ids: AW- then zeros.
LOCATION_ID_PREFIX = r"^AW-0*"
# Prefix of CRM customer keys: AW then zeros.
CUSTOMER_KEY_PREFIX = r"^AW0*"

CUSTOMER_RAW_ORDER = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
]

SILVER_SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]

SILVER_PRODUCT_COLUMNS = [
    "prd_id",
    "prd_key",
    "prd_clean_key",
    "prd_cat",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_start_dt",
    "prd_end_dt",
]


def _customer_attributes() -> list:
    """Customer key, trimmed names and expanded codes."""
    return [
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CUSTOMER_GENDER).alias("cst_gndr"),
    ]


def silver_customers(raw: DataFrame) -> DataFrame:
    """One newest row per customer id.

    The newest row has the latest parsed create date, an unparseable or
    missing date counting as newest; remaining ties go to the smallest raw
    columns.  Names are trimmed, codes expanded, the date parsed.
    """
    parsed = raw.withColumn("__date", parse_iso_date("cst_create_date"))
    order = [F.col("__date").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_RAW_ORDER
    ]
    newest = latest_per_key(parsed, ["cst_id"], order)
    return newest.select(
        F.col("cst_id").cast("int").alias("cst_id"),
        *_customer_attributes(),
        F.col("__date").alias("cst_create_date"),
    )


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, with the dates it was valid.

    Rows of one customer and create date are reduced to the one that
    :func:`silver_customers` would choose; a missing date comes last.  A row
    that changes no attribute starts no version.  At most one row per customer
    and day reaches the version windows, however often rows are repeated.
    """
    day = F.coalesce(F.unix_date("__date"), F.lit(2**31 - 1))
    dated = raw.withColumn("__date", parse_iso_date("cst_create_date")).withColumn("__day", day)
    daily = latest_per_key(dated, ["cst_id", "__day"], [F.col(c).asc_nulls_last() for c in CUSTOMER_RAW_ORDER])
    names = CUSTOMER_RAW_ORDER[:-1]
    rows = daily.select(F.col("cst_id").cast("int").alias("cst_id"), *_customer_attributes(), "__date", "__day")
    in_order = Window.partitionBy("cst_id").orderBy("__day")
    changed = rows.withColumn("__before", F.lag(F.struct(*names)).over(in_order)).filter(
        F.col("__before").isNull() | ~F.col("__before").eqNullSafe(F.struct(*names))
    )
    return changed.select(
        "cst_id",
        F.row_number().over(in_order).alias("version"),
        *names,
        F.col("__date").alias("valid_from"),
        F.date_sub(F.lead("__date").over(in_order), 1).alias("valid_to"),
        F.lead("__day").over(in_order).isNull().alias("is_current"),
    )


def product_key_parts(prd_key) -> tuple:
    """(clean key, category code) of a product key.

    The key is trimmed; the clean key runs from character 7; the category
    code is the first five characters with the first '-' made '_'.
    """
    k = trim_spaces(prd_key)
    clean = k.substr(F.lit(7), F.lit(2147483647))
    cat = F.regexp_replace(F.substring(k, 1, 5), r"^([^-]*)-", "$1_")
    return clean, cat


def silver_products(raw: DataFrame) -> DataFrame:
    """Every product version with split keys, typed cost, expanded line and repaired dates."""
    clean, cat = product_key_parts(F.col("prd_key"))
    base = raw.select(
        F.col("prd_id").cast("int").alias("prd_id"),
        F.col("prd_key"),
        clean.alias("prd_clean_key"),
        cat.alias("prd_cat"),
        trim_spaces("prd_nm").alias("prd_nm"),
        parse_int("prd_cost").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, fold_case=False, fallback="trimmed").alias("prd_line"),
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").alias("prd_end_dt"),
    )
    return repair_validity(base, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])


def silver_sales(raw: DataFrame) -> DataFrame:
    """Every order line with trimmed keys, parsed dates and repaired measures.

    Measures become absolute values; a single missing measure is filled when
    the other two determine it.  Totals that disagree with quantity x price
    are kept.
    """
    sales, quantity, price = repair_measures("sls_sales", "sls_quantity", "sls_price")
    return raw.select(
        trim_spaces("sls_ord_num").alias("sls_ord_num"),
        trim_spaces("sls_prd_key").alias("sls_prd_key"),
        F.col("sls_cust_id").cast("int").alias("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        quantity.alias("sls_quantity"),
        price.alias("sls_price"),
    )


def demographic_number(cid) -> object:
    """CRM customer number encoded in an ERP demographic id."""
    return extract_int(cid, DEMOGRAPHIC_ID_PREFIX)


def location_number(cid) -> object:
    """CRM customer number encoded in an ERP location id."""
    return extract_int(cid, LOCATION_ID_PREFIX)


def silver_demographics(raw: DataFrame) -> DataFrame:
    """Every demographic row with the derived customer number, birth date and gender."""
    return raw.select(
        F.col("cid"),
        demographic_number(F.col("cid")).alias("cid_clean"),
        parse_iso_date("bdate").alias("bdate"),
        normalize_synonyms("gen", ERP_GENDER).alias("gen"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Every location row with the derived customer number and normalised country."""
    return raw.select(
        F.col("cid"),
        location_number(F.col("cid")).alias("cid_clean"),
        normalize_synonyms("cntry", COUNTRY).alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """The category table, unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


SILVER_MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver_frames(raw) -> dict[str, DataFrame]:
    """All six silver relations from the six raw relations, keyed by table name."""
    return {name: model(raw[name]) for name, model in SILVER_MODELS.items()}
