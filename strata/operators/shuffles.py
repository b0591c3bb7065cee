"""Shuffles whose tasks stay small however large the table is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def shuffle_by(df: DataFrame, *columns: str, rows: int) -> DataFrame:
    """``df`` shuffled by ``columns``, ready to be grouped by them; ``rows`` is about its row count.

    Where the session's shuffle partitions would hold more than ``ROWS_PER_TASK``
    rows each, there are more of them.
    """
    needed = math.ceil(rows / ROWS_PER_TASK)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*columns)
    return df.repartition(needed, *columns)
