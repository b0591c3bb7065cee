"""Repair of the three sales measures: total, quantity and unit price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def repair_sign(c: ColumnOrName) -> Column:
    """Absolute value of an int measure; NULL where it does not fit in 32 bits."""
    return F.abs(_col(c).cast("bigint")).try_cast("int")


def repair_measures(total: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> tuple[Column, Column, Column]:
    """Absolute values of total = a * b, with a measure filled when it alone is NULL.

    Values are narrowed to 32 bits last, so one without a 32-bit absolute value
    still determines another, and is itself NULL in the result.
    """
    raw = [_col(c) for c in (total, a, b)]
    t, x, y = (F.abs(c.cast("bigint")) for c in raw)
    alone = sum((c.isNull().cast("int") for c in raw[1:]), raw[0].isNull().cast("int")) == 1
    filled = (impute_total(t, x, y), impute_factor(x, t, y), impute_factor(y, t, x))
    return tuple(F.when(alone, f).otherwise(own).try_cast("int") for f, own in zip(filled, (t, x, y), strict=True))


def impute_total(total: Column, a: Column, b: Column) -> Column:
    """A missing total is ``a * b``; NULL when that overflows 32 bits."""
    return F.coalesce(total, F.try_multiply(a, b))


def impute_factor(factor: Column, total: Column, other: Column) -> Column:
    """A missing factor is ``total / other`` when ``other`` is non-zero and divides exactly, as a bigint."""
    divides = (other != 0) & (F.try_mod(total, other) == 0)
    return F.coalesce(factor, F.when(divides, (total / other).cast("bigint")))
