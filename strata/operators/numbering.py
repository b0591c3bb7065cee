"""Gap-free numbering and running totals in a global order, without a single-task window.

Rows are range-partitioned and sorted, then stored with their place in their
partition.  What lies before a partition is a sum over one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.storage import materialize

# monotonically_increasing_id() holds the partition above 33 bits of place.
PLACE_BITS = 33


def store_ordered(df: DataFrame, order: Sequence[Column | str], name: str = "ordered") -> DataFrame:
    """``df`` stored in the given order, with ``part`` (range partition) and ``place`` (row in it, from 0)."""
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", PLACE_BITS))
        .withColumn("place", F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
    )
    return materialize(placed, name)


def number_rows(ordered: DataFrame, number: str, within: Sequence[str] = ()) -> DataFrame:
    """Adds ``number``, gap-free from 0, to rows from :func:`store_ordered`.

    ``within`` restarts the numbers for each value of these columns; the stored
    order must begin with them.
    """
    parts = ordered.groupBy("part", *within).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first_place"))
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("part").alias("_part"),
        *[F.col(c).alias(f"_{c}") for c in within],
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_place")).alias("_start"),
    )
    same = ordered["part"] == starts["_part"]
    for column in within:
        same = same & ordered[column].eqNullSafe(starts[f"_{column}"])
    # At most one row per partition and group boundary.
    return ordered.join(F.broadcast(starts), same).withColumn(number, F.col("_start") + F.col("place")).drop(
        "part", "place", *starts.columns
    )
