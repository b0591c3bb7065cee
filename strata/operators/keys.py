"""Gap-free surrogate keys numbered 1..N in a stated order, without one global task.

A plain ``row_number() OVER (ORDER BY ...)`` makes Spark move every row into a
single partition.  Instead the rows are cut into ordered ranges ("buckets")
whose boundaries are frozen as literals, each bucket is numbered by its own
window task, and each bucket's first number is the running total of the sizes
of the buckets before it.

Boundaries only affect balance, never the numbers, so re-evaluating the plan
gives the same keys.  The bucket count grows with the row count and the
offsets table has one row per bucket, so its broadcast has a proven bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET = 1_000_000
SAMPLES_PER_BUCKET = 64
MAX_BUCKETS = 8192


def _sort_struct(cols: Sequence[str]) -> Column:
    """A struct whose natural ordering is ``cols`` ascending with NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def _literal_struct(row, types: Sequence[T.DataType]) -> Column:
    fields = []
    for i, dt in enumerate(types):
        fields.append(F.lit(row[2 * i]).cast("boolean").alias(f"n{i}"))
        fields.append(F.lit(row[2 * i + 1]).cast(dt).alias(f"v{i}"))
    return F.struct(*fields)


def _bucket_expr(key: Column, splits: list[Column], lo: int, hi: int) -> Column:
    """Index of the bucket holding ``key``: binary search over ``splits[lo:hi]``.

    Bucket ``i`` holds keys with ``splits[i-1] <= key < splits[i]``.
    """
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < splits[mid], _bucket_expr(key, splits, lo, mid)).otherwise(
        _bucket_expr(key, splits, mid + 1, hi)
    )


def bucket_bounds(
    df: DataFrame,
    order: Sequence[str],
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    samples_per_bucket: int = SAMPLES_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    seed: int = 17,
    total: int | None = None,
) -> list[tuple]:
    """Boundaries cutting ``df`` into ordered buckets of about ``rows_per_bucket`` rows.

    Each boundary is a tuple ``(is_null_0, value_0, is_null_1, value_1, ...)``
    over the ``order`` columns.  Runs one count and, when more than one
    bucket is needed, one bounded sample (about ``samples_per_bucket`` rows
    per bucket) whose sorted keys give the boundaries.  Pass ``total`` when
    the row count is already known to skip the count.
    """
    cols = list(order)
    if total is None:
        total = df.count()
    buckets = max(1, min(max_buckets, math.ceil(total / rows_per_bucket)))
    if buckets == 1:
        return []
    fraction = min(1.0, samples_per_bucket * buckets / total)
    sample = (
        df.select(_sort_struct(cols).alias("k")).sample(fraction=fraction, seed=seed).orderBy("k").collect()
    )
    bounds: list[tuple] = []
    for i in range(1, buckets):
        if sample:
            b = tuple(sample[min(len(sample) - 1, i * len(sample) // buckets)]["k"])
            if not bounds or b != bounds[-1]:
                bounds.append(b)
    return bounds


def with_surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str = "surrogate_key",
    *,
    bounds: list[tuple] | None = None,
    **sizing,
) -> DataFrame:
    """Add ``name``, a bigint numbering all rows 1..N without gaps.

    Rows are numbered in ascending binary order of ``order``, NULLs last.
    Rows that tie on every ordering column get consecutive numbers in an
    unspecified order.  The new column comes first.

    ``bounds`` defaults to :func:`bucket_bounds` of ``df`` (``sizing`` is
    passed to it); pass an input that is cheap to re-read (a table or a
    materialized result).
    """
    cols = list(order)
    if bounds is None:
        bounds = bucket_bounds(df, cols, **sizing)
    ordering = [F.col(c).asc_nulls_last() for c in cols]
    if not bounds:
        # At most ``rows_per_bucket`` rows: one ordered task numbers them all.
        numbered = df.withColumn(name, F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))
        return numbered.select(name, *[F.col(c) for c in df.columns])
    key = _sort_struct(cols)
    types = [df.schema[c].dataType for c in cols]
    splits = [_literal_struct(b, types) for b in bounds]
    bucket = _bucket_expr(key, splits, 0, len(splits))
    keyed = df.withColumn("__bucket", bucket)
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy("__bucket").orderBy(*ordering)
    numbered = keyed.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (F.col("__offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.select(name, *[F.col(c) for c in df.columns])


def surrogate_key_sql(
    source_sql: str, columns: Sequence[str], order: Sequence[str], bucket: str, name: str = "surrogate_key"
) -> str:
    """Spark SQL text numbering the rows of ``source_sql`` like :func:`with_surrogate_key`.

    ``bucket`` is a SQL expression of the first ordering column that never
    falls where the column rises, and is NULL for NULL only: a range of an
    integer, or the first characters of a text.  Each bucket is numbered by its
    own task, so a view defined by this text spreads over more tasks as its
    tables grow.
    """
    order_by = ", ".join(f"`{c}` ASC NULLS LAST" for c in order)
    select_cols = ", ".join(f"b.`{c}`" for c in columns)
    return f"""
WITH __rows AS ({source_sql}),
__bucketed AS (SELECT *, {bucket} AS __bucket FROM __rows),
__offsets AS (
  SELECT __bucket,
         coalesce(sum(__size) OVER (ORDER BY __bucket ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS __offset
  FROM (SELECT __bucket, count(*) AS __size FROM __bucketed GROUP BY __bucket))
SELECT CAST(o.__offset + row_number() OVER (PARTITION BY b.__bucket ORDER BY {order_by}) AS BIGINT) AS `{name}`,
       {select_cols}
FROM __bucketed b JOIN __offsets o ON b.__bucket <=> o.__bucket
"""
