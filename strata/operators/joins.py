"""Join operators: size-checked lookups, key lookups and NULL-aware anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides at or below this many rows are broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts per task and sums the counts."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Larger sides are left to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``lookup`` on ``df[left_on] == lookup[right_on]``; unmatched rows stay.

    Several matching lookup rows multiply the left row.  ``right_on`` is
    dropped from the output when the names differ.
    """
    right = broadcast_if_small(lookup, max_broadcast_rows)
    out = df.join(right, df[left_on] == right[right_on], "left")
    if left_on != right_on:
        out = out.drop(right[right_on])
    return out


def null_aware_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is ``NOT IN (SELECT other_col FROM other)``.

    SQL semantics: if the right side holds a NULL the result is empty; if the
    right side is empty every row is returned, NULL keys included; otherwise
    rows with a NULL key are dropped.  Planned as a shuffle anti join of the
    distinct right keys plus two scalar subqueries (right row count and
    right NULL count), so neither side needs to be broadcast whole.
    """
    right_keys = other.select(F.col(other_col).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    rows = other.select(F.count(F.lit(1))).scalar()
    nulls = other.select(F.count_if(F.col(other_col).isNull())).scalar()
    anti = df.join(right_keys, df[col] == right_keys["__k"], "left_anti")
    return anti.filter((rows == 0) | ((nulls == 0) & F.col(col).isNotNull()))


def orphans(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` matches no ``parent_col`` value."""
    keys = parent.select(F.col(parent_col).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return df.filter(F.col(col).isNotNull()).join(keys, F.col(col) == keys["__k"], "left_anti")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose non-NULL key occurs on two or more rows."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    dup = (
        df.filter(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(*[F.col(k).alias(f"__dup_{k}") for k in keys])
    )
    cond = None
    for k in keys:
        c = df[k] == dup[f"__dup_{k}"]
        cond = c if cond is None else cond & c
    return df.join(dup, cond, "left_semi")


def splittable_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, with hot keys splittable on both sides.

    Adaptive execution can only split the preserved side of an outer join,
    so a right-side key holding a large share of rows would land in one task.
    Written instead as the inner join (either side can be split) plus the
    left rows whose key the right side lacks (an anti join against the
    right's distinct keys, which are reduced map-side).  Column names of the
    two sides must not overlap.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("__rk")).filter(F.col("__rk").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["__rk"], "left_anti")
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
