"""Connected components of a link table, by distributed union-find.

Alternating large-star and small-star steps hang every node below the smallest
node that it knows of, until the links form one star per component.  All steps
are joins and partial aggregates, so a node with very many links can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one ordered type, ``u`` and ``v``, in any
    direction; repeats and links of a node to itself are ignored, as are rows
    with a null.  Returns node and component (the smallest node of the
    component), one row per node other than the component's smallest; a node
    without a row is its own component.
    """
    stars = materialize(
        links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before, state = None, _state(stars)
    while state != before and state[0]:
        stars = materialize(_small_star(_large_star(stars)), "links")
        before, state = state, _state(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
