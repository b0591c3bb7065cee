"""Incremental merges of arriving raw batches into silver tables.

``merge_customers`` keeps one newest row per customer: it stores, per
cst_id, the raw row that ranks first under the silver customer rule, and a
new batch only replaces a stored row by a row that ranks above it.  Because
"ranks first" is a maximum under a total order, the result does not depend
on how rows were split into batches, their order, or replays.

``merge_products`` upserts product versions by prd_id and rebuilds validity
dates only for the product keys a batch touches.  It keeps each version's
parsed original dates next to the repaired ones, because the repair of a
key depends on its versions' original dates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_iso_date
from strata.operators.history import repair_validity
from strata.operators.storage import materialize
from strata.plans import silver
from strata.sources.schemas import DECLARED_COLUMNS
from strata.sources.versioned import VersionedTable

CUSTOMER_RAW = [n for n, _ in DECLARED_COLUMNS["crm_cust_info"]]


def _newest_raw_customers(raw: DataFrame) -> DataFrame:
    """Per cst_id, the raw row the silver customer rule keeps."""
    from strata.operators.ranking import latest_per_key

    parsed = raw.withColumn("__date", parse_iso_date("cst_create_date"))
    order = [F.col("__date").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in silver.CUSTOMER_RAW_ORDER
    ]
    return latest_per_key(parsed, ["cst_id"], order).select(*CUSTOMER_RAW)


def merge_customers(target: VersionedTable, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of raw customer rows into the target (skipped if already applied)."""
    if target.applied(batch_id):
        return
    incoming = batch.select(*CUSTOMER_RAW)
    stored = target.current()
    candidates = incoming if stored is None else stored.select(*CUSTOMER_RAW).unionByName(incoming)
    target.commit(_newest_raw_customers(candidates), batch_id)


def customers_table(target: VersionedTable) -> DataFrame:
    """The silver customer rows of the merged target."""
    stored = target.current()
    if stored is None:
        raise ValueError("no batch has been merged yet")
    return silver.silver_customers(stored)


def upsert_customer_batches(target: VersionedTable, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Merge batches in the order given; returns the silver customers of the target."""
    for batch_id, batch in batches:
        merge_customers(target, batch, batch_id)
    return customers_table(target)


def _product_rows(raw: DataFrame) -> DataFrame:
    """Silver product columns before date repair, with the parsed original dates kept."""
    clean, cat = silver.product_key_parts(F.col("prd_key"))
    from strata.functions import decode, parse_int, trim_spaces

    return raw.select(
        F.col("prd_id").cast("int").alias("prd_id"),
        F.col("prd_key"),
        clean.alias("prd_clean_key"),
        cat.alias("prd_cat"),
        trim_spaces("prd_nm").alias("prd_nm"),
        parse_int("prd_cost").alias("prd_cost"),
        decode("prd_line", silver.PRODUCT_LINE, fold_case=False, fallback="trimmed").alias("prd_line"),
        parse_iso_date("prd_start_dt").alias("orig_start_dt"),
        parse_iso_date("prd_end_dt").alias("orig_end_dt"),
    )


def _repair(rows: DataFrame) -> DataFrame:
    staged = rows.withColumn("prd_start_dt", F.col("orig_start_dt")).withColumn(
        "prd_end_dt", F.col("orig_end_dt")
    )
    return repair_validity(staged, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])


def merge_products(target: VersionedTable, batch: DataFrame, batch_id: str) -> None:
    """Upsert a batch of raw product rows by prd_id and rebuild dates of the keys it touches."""
    if target.applied(batch_id):
        return
    # A prd_id repeated inside the batch keeps its newest version.
    newest = Window.partitionBy("prd_id").orderBy(F.desc_nulls_last("orig_start_dt"), F.desc_nulls_last("prd_key"))
    incoming = _product_rows(batch).withColumn("__n", F.row_number().over(newest)).filter("__n = 1").drop("__n")
    incoming = materialize(incoming, "product_batch")
    stored = target.current()
    if stored is None:
        target.commit(_repair(incoming), batch_id)
        return
    base_cols = incoming.columns
    kept = stored.select(*base_cols).join(incoming.select("prd_id"), "prd_id", "left_anti")
    merged = kept.unionByName(incoming)
    # A prd_id that moves to another key changes both keys.
    left = stored.join(incoming.select("prd_id"), "prd_id", "left_semi").select("prd_key")
    touched = incoming.select("prd_key").union(left).distinct()
    rebuilt = _repair(merged.join(touched, "prd_key", "left_semi").select(*base_cols))
    untouched = stored.join(touched, "prd_key", "left_anti").select(*rebuilt.columns)
    target.commit(untouched.unionByName(rebuilt), batch_id)


def products_table(target: VersionedTable) -> DataFrame:
    """The silver product rows of the merged target."""
    stored = target.current()
    if stored is None:
        raise ValueError("no batch has been merged yet")
    return stored.select(*silver.SILVER_PRODUCT_COLUMNS)


def upsert_product_batches(target: VersionedTable, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Merge batches in the order given; returns the silver products of the target."""
    for batch_id, batch in batches:
        merge_products(target, batch, batch_id)
    return products_table(target)
