"""Reconciliation of one attribute delivered by two sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reconcile(primary: Column, secondary: Column) -> Column:
    """The value both sources agree on.

    ``primary`` when ``secondary`` is NULL or equal (case-sensitive);
    ``secondary`` when ``primary`` is NULL; NULL when both are present and
    differ.  A conflict is left unresolved rather than guessed.
    """
    return (
        F.when(secondary.isNull() | (primary == secondary), primary)
        .when(primary.isNull(), secondary)
        .otherwise(F.lit(None).cast("string"))
    )
