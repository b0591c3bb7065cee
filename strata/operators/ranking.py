"""Top-1 and latest-value selection per key."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = datetime.date(9999, 12, 31)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per non-NULL key: the first under ``order``.

    ``order`` must spell out NULL placement.  Rows with a NULL key are
    dropped.  Catalyst plans ``row_number() == 1`` with a group limit on both
    sides of the shuffle, so a key with very many rows is reduced map-side
    before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.filter(not_null)
        .withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def current_rows(df: DataFrame, keys: Sequence[str], end: str) -> DataFrame:
    """Rows whose end date, NULL read as 9999-12-31, is the latest of their key.

    Ties are all kept, so a key with two open rows keeps both, and a key whose
    every row is closed keeps its last one.  Rows with a NULL key are dropped.
    The latest end per key is a partially aggregated maximum (one row per key
    leaves each task), then a semi join keeps the matching rows; a key with
    very many rows is split by adaptive skew handling, not sent to one task.
    """
    eff = F.coalesce(F.col(end), F.lit(OPEN_END))
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    rows = df.filter(not_null)
    latest = rows.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.max(eff).alias("__latest"))
    cond = (eff == latest["__latest"])
    for k in keys:
        cond = cond & (rows[k] == latest[f"__k_{k}"])
    return rows.join(latest, cond, "left_semi")
