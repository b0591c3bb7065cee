"""Data tests that return their violations.

A test passes when it returns no rows.  The generic tests (not_null, unique,
accepted, references) share one output shape, ``(test, column, value, n)``,
so a suite of them on one relation is a single union.  ``value`` is the
offending value as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import orphans

FAILURE_COLUMNS = ["test", "column", "value", "n"]


def _shape(df: DataFrame, test: str, column: str, value, n) -> DataFrame:
    return df.select(
        F.lit(test).alias("test"),
        F.lit(column).alias("column"),
        value.cast("string").alias("value"),
        n.cast("bigint").alias("n"),
    )


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """One row (value NULL, n = NULL count) per column that holds NULLs, all counted in one pass."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = counted.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n")) for c in columns])).alias("r"))
    return rows.filter(F.col("r.n") > 0).select(
        F.lit("not_null").alias("test"), "r.column", F.lit(None).cast("string").alias("value"), F.col("r.n").cast("bigint").alias("n")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its row count."""
    counted = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
    )
    return _shape(counted, "unique", column, F.col(column), F.col("__n"))


def accepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count."""
    counted = (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return _shape(counted, "accepted", column, F.col(column), F.col("__n"))


def references(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row per non-NULL child value absent from the parent, with its child row count."""
    counted = (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    missing = orphans(counted, column, parent, parent_column)
    return _shape(missing, "references", column, F.col(column), F.col("__n"))


def run_suite(failures: Sequence[DataFrame]) -> DataFrame:
    """Union several generic test results into one relation."""
    out = failures[0]
    for f in failures[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class Check:
    """A named data test over one relation.

    ``build`` returns the violations; the check fails (or warns) when it
    returns rows.
    """

    name: str
    relation: str
    build: Callable[[], DataFrame]
    severity: str = "error"
    tags: tuple[str, ...] = field(default_factory=tuple)


def check_report(checks: Sequence[Check]) -> DataFrame:
    """One verdict row per check: check, relation, severity, failures, status.

    Each check's violations are counted by a global aggregate, and the counts
    are unioned, so only one small row per check reaches the result.
    """
    rows = []
    for c in checks:
        counted = c.build().agg(F.count(F.lit(1)).alias("failures"))
        rows.append(
            counted.select(
                F.lit(c.name).alias("check"),
                F.lit(c.relation).alias("relation"),
                F.lit(c.severity).alias("severity"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return out.withColumn("status", status)
