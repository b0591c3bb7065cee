"""Validity-range repair for versioned rows (slowly changing dimension, type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _null_last(columns: Sequence[str]) -> Column:
    """A struct that sorts like the columns do, with NULLs last."""
    return F.struct(*[f for i, c in enumerate(columns) for f in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])


def with_next_start(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str]) -> DataFrame:
    """Add ``__next`` (the following version's start) and ``__size`` (versions of the key).

    Versions are first reduced to the different starts of each key, a partial
    aggregate, so the windows hold at most one row per key and day however many
    versions a key has.  Within one start every version but the last is followed
    by another of the same start.  ``tiebreak`` must make the order total.
    """
    starts = df.groupBy(*keys, start).agg(F.max(_null_last(tiebreak)).alias("__last"), F.count(F.lit(1)).alias("__n"))
    key = Window.partitionBy(*keys)
    starts = starts.select(
        *[F.col(c).alias(f"__of_{c}") for c in [*keys, start]],
        "__last",
        F.lead(start).over(key.orderBy(F.col(start).asc_nulls_last())).alias("__following"),
        F.sum("__n").over(key).alias("__size"),
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in [*keys, start]])
    following = F.when(_null_last(tiebreak) == F.col("__last"), F.col("__following")).otherwise(F.col(start))
    return df.join(starts, same).select(*df.columns, following.alias("__next"), "__size")


def repair_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Rebuild ``[start, end]`` ranges of the versions of each key.

    Versions of a key are ordered by ``start`` (NULL last), ties broken by
    ``tiebreak``.  The first matching rule wins:

    1. a following version exists: end becomes its start minus one day;
    2. the key has one version and end < start: start and end swap;
    3. end < start on the last of several versions: end becomes NULL;
    4. otherwise both stay.
    """
    tmp = with_next_start(df, keys, start, tiebreak)
    s, e, n, sz = F.col(start), F.col(end), F.col("__next"), F.col("__size")
    inverted = e < s
    lone_inverted = n.isNull() & (sz == 1) & inverted
    new_start = F.when(lone_inverted, e).otherwise(s)
    new_end = (
        F.when(n.isNotNull(), F.date_sub(n, 1))
        .when(lone_inverted, s)
        .when(inverted, F.lit(None).cast("date"))
        .otherwise(e)
    )
    return (
        tmp.withColumn("__new_start", new_start)
        .withColumn("__new_end", new_end)
        .withColumn(start, F.col("__new_start"))
        .withColumn(end, F.col("__new_end"))
        .select(*df.columns)
    )
