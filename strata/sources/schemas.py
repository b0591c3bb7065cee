"""Declared schemas of the six raw extracts.

Every column is nullable.  Texts stay text (dates included) because the
cleaning rules inspect their exact shape; ids are 64-bit; the three sales
measures are 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared (column, type) pairs of each raw extract, in column order.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "string"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "string"),
        ("prd_line", "string"),
        ("prd_start_dt", "string"),
        ("prd_end_dt", "string"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "string"),
        ("sls_ship_dt", "string"),
        ("sls_due_dt", "string"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ],
    "erp_cust_az12": [
        ("cid", "string"),
        ("bdate", "string"),
        ("gen", "string"),
    ],
    "erp_loc_a101": [
        ("cid", "string"),
        ("cntry", "string"),
    ],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
    ],
}

RAW_TABLES: list[str] = list(DECLARED_COLUMNS)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}


def raw_schema(table: str) -> T.StructType:
    """The declared Spark schema of a raw extract."""
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in DECLARED_COLUMNS[table]]
    )
