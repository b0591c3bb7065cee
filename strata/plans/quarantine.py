"""Quarantine of cleaned order lines that fail basic integrity rules.

Each silver sales line is tagged with every reason it fails, in a fixed
order.  Lines without a reason are accepted.  Writing splits the tagged
lines into an accepted table and a quarantine table, so every line lands in
exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.storage import materialize
from strata.plans.silver import SILVER_SALES_COLUMNS

# Reasons, in the order they are listed on a line.
REASONS = [
    "bad_order_date",
    "unknown_customer",
    "unknown_product",
    "missing_measure",
    "inconsistent_total",
]


def tag_reasons(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver sales lines with ``reasons``: comma-joined failing rules, NULL when clean.

    Known customers and products are reduced to distinct keys first; each
    is broadcast only when its row count is proven small.
    """
    known_c = broadcast_if_small(
        customers.select(F.col("cst_id").alias("__c")).filter(F.col("__c").isNotNull()).distinct()
        .withColumn("__c_hit", F.lit(True))
    )
    known_p = broadcast_if_small(
        products.select(F.col("prd_clean_key").alias("__p")).filter(F.col("__p").isNotNull()).distinct()
        .withColumn("__p_hit", F.lit(True))
    )
    joined = sales.join(known_c, sales["sls_cust_id"] == known_c["__c"], "left").join(
        known_p, sales["sls_prd_key"] == known_p["__p"], "left"
    )
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    flags = {
        "bad_order_date": F.col("sls_order_dt").isNull(),
        "unknown_customer": F.col("__c_hit").isNull(),
        "unknown_product": F.col("__p_hit").isNull(),
        "missing_measure": s.isNull() | q.isNull() | p.isNull(),
        "inconsistent_total": s.isNotNull()
        & q.isNotNull()
        & p.isNotNull()
        & (s.cast("bigint") != q.cast("bigint") * p.cast("bigint")),
    }
    parts = [F.when(flags[r], F.lit(r)) for r in REASONS]
    reasons = F.nullif(F.concat_ws(",", *parts), F.lit(""))
    return joined.select(*SILVER_SALES_COLUMNS, reasons.alias("reasons"))


def write_quarantine(tagged: DataFrame, root: str) -> DataFrame:
    """Write accepted lines to ``<root>/accepted`` and the others to ``<root>/quarantined``.

    The tagged lines are computed once (written to the checkpoint folder)
    and split from there, so both tables come from the same evaluation.
    Both tables are replaced.  Returns the union of both tables as read
    back.
    """
    accepted_path = f"{root.rstrip('/')}/accepted"
    quarantine_path = f"{root.rstrip('/')}/quarantined"
    staged = materialize(tagged, "tagged_sales")
    staged.filter(F.col("reasons").isNull()).drop("reasons").write.mode("overwrite").parquet(accepted_path)
    staged.filter(F.col("reasons").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = tagged.sparkSession
    accepted = spark.read.parquet(accepted_path).withColumn("reasons", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(quarantine_path))
