"""Resharding that moves the fewest bytes, by minimum-cost flow.

The sizes of the old shards and the capacities of the new ones make a transport
problem: bytes that stay in the shard of the same number cost nothing, all
others cost themselves.  Its solution says how many bytes go from each old shard
to each new one.  Old shards are cut into blocks of consecutive documents of
these sizes, and the new shards are written in the order of doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows, store_ordered


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> list[list[int]]:
    """Bytes to send from each old to each new shard, at the least total that changes number.

    Successive shortest paths; ``capacities`` must hold the sum of ``sizes``.
    """
    flow = [[0] * len(capacities) for _ in sizes]
    left, free = list(sizes), list(capacities)
    while any(left):
        # Bellman-Ford over old shards (negative: undo a transfer) and new shards.
        cost = {("old", i): 0 for i, size in enumerate(left) if size}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i, row in enumerate(flow):
                for j, sent in enumerate(row):
                    old, new, price = ("old", i), ("new", j), int(i != j)
                    if old in cost and cost[old] + price < cost.get(new, 1 << 60):
                        cost[new], came[new], changed = cost[old] + price, old, True
                    if sent and new in cost and cost[new] - price < cost.get(old, 1 << 60):
                        cost[old], came[old], changed = cost[new] - price, new, True
        end = min((("new", j) for j, room in enumerate(free) if room), key=lambda node: cost[node])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min([left[path[-1][1]], free[end[1]], *(flow[b[1]][a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            if a[0] == "old":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
        left[path[-1][1]] -= amount
        free[end[1]] -= amount
    return flow


def reshard(docs: DataFrame, shards: int, *, old: str = "old_shard") -> DataFrame:
    """``docs`` rewritten into ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``old``, the number of the
    shard that holds the row now (from 0, few values).  A row's size is the UTF-8
    length of its text plus 1; a null text counts as empty.  A shard's size
    differs from its share by at most one document per block that it receives.
    An empty table gives an empty result.

    Returns the columns of ``docs`` with size, shard and slot (place in the
    shard, gap-free from 0).
    """
    sized = docs.withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("bigint"))
    ordered = store_ordered(sized.select(old, "doc_id", "size"), [old, "doc_id"], "sizes")
    parts = ordered.groupBy(old, "part").agg(F.sum("size").alias("bytes"))
    totals = {row[0]: row[1] for row in parts.groupBy(old).agg(F.sum("bytes")).collect()}
    numbers = range(max(totals, default=-1) + 1)
    total = sum(totals.values())
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_transfers([totals.get(i, 0) for i in numbers], capacities)

    # Blocks of each old shard as ranges of its running total, then as ranges of doc_id.
    blocks = []
    for i, row in enumerate(flow):
        start = 0
        for j, amount in enumerate(row):
            if amount:
                blocks.append((i, j, start, start + amount))
                start += amount
    spark = docs.sparkSession
    blocks = F.broadcast(spark.createDataFrame(blocks, f"{old} int, shard int, low bigint, high bigint"))
    before = Window.partitionBy(old).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(old, "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(old, "part").orderBy("place")
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ordered.join(F.broadcast(starts), [old, "part"]).withColumn("middle", middle)
    ranges = (
        placed.join(blocks, old)
        .filter("middle >= low and middle < high")
        .groupBy(old, "shard")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    )
    ranges = spark.createDataFrame(ranges.collect(), ranges.schema).withColumnRenamed(old, "_old")
    inside = (sized[old] == ranges["_old"]) & (
        sized["doc_id"].between(ranges["first_id"], ranges["last_id"]) | sized["doc_id"].isNull()
    )
    moved = sized.join(F.broadcast(ranges), inside).drop("_old", "first_id", "last_id")
    return number_rows(store_ordered(moved, ["shard", "doc_id"], "shards"), "slot", ["shard"])
