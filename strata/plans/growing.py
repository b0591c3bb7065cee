"""Surrogate keys that last, and a sales fact that grows load by load.

Natural keys are numbered once, in the load that first brings them, and keep
their number.  Order lines are stored with the keys known by then.  A line whose
customer or product is unknown waits; when a later load brings it, its key is
stored beside the line, so no file of an earlier load is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows, store_ordered
from strata.plans.gold import FACT_COLUMNS
from strata.sources.loads import LoadedTable

LINE_SCHEMA = (
    "line bigint, sls_cust_id int, sls_prd_key string, order_number string, customer_key bigint, product_key bigint, "
    "order_date date, ship_date date, due_date date, revenue int, quantity_sold int, price int, waits boolean"
)
LATE_KEY_SCHEMA = "line_load string, line bigint, customer_key bigint, product_key bigint"


def key_table(spark: SparkSession, path: str, natural_type: str) -> LoadedTable:
    """The stored keys of one dimension."""
    return LoadedTable(spark, path, f"natural_key {natural_type}, surrogate_key bigint")


def number_new_keys(keys: LoadedTable, load: str, arrived: DataFrame) -> None:
    """Give the natural keys that no earlier load brought the next numbers, in ascending order.

    ``arrived`` has one column, in which nulls and repeats are ignored.  A
    finished load changes nothing when it is replayed.
    """
    if load in keys.finished:
        return
    known = keys.read()
    arrived = arrived.toDF("natural_key").filter("natural_key is not null").distinct()
    new = arrived.join(known.select("natural_key"), "natural_key", "left_anti")
    given = known.agg(F.max("surrogate_key")).first()[0] or 0
    numbered = number_rows(store_ordered(new, [F.asc("natural_key")], "new_keys"), "before")
    keys.add(load, numbered.select("natural_key", (F.col("before") + given + 1).alias("surrogate_key")))


class GrowingFact:
    """The sales fact below ``path``, with the key tables of its customers and products."""

    def __init__(self, spark: SparkSession, path: str, customers: LoadedTable, products: LoadedTable):
        self.customers, self.products = customers, products
        self.lines = LoadedTable(spark, f"{path}/lines", LINE_SCHEMA, split_by=("waits",))
        self.late_keys = LoadedTable(spark, f"{path}/late_keys", LATE_KEY_SCHEMA)

    def add(self, load: str, sales: DataFrame) -> None:
        """Add the silver order lines of a load, and the keys it brought to lines of earlier loads.

        Number the customers and products of the load first.  A finished load
        changes nothing when it is replayed.
        """
        if load in self.lines.finished:
            return
        keys = {
            "sls_cust_id": ("customer_key", self.customers.read()),
            "sls_prd_key": ("product_key", self.products.read()),
        }
        waiting = self.lines.read(but=load).filter("waits").select("load", "line", "sls_cust_id", "sls_prd_key")
        found = []
        for column, (key, known) in keys.items():
            new = known.filter(F.col("load") == load).select(F.col("natural_key").alias(column), F.col("surrogate_key").alias(key))
            arrived = waiting.join(new, column).select(F.col("load").alias("line_load"), "line", key)
            found.append(arrived)
        self.late_keys.add(load, found[0].unionByName(found[1], allowMissingColumns=True))

        for column, (key, known) in keys.items():
            known = known.select(F.col("natural_key").alias(column), F.col("surrogate_key").alias(key))
            sales = sales.join(known, column, "left")
        lacks_customer = F.col("sls_cust_id").isNotNull() & F.col("customer_key").isNull()
        lacks_product = F.col("sls_prd_key").isNotNull() & F.col("product_key").isNull()
        self.lines.add(
            load,
            sales.select(
                F.monotonically_increasing_id().alias("line"),
                "sls_cust_id",
                "sls_prd_key",
                F.col("sls_ord_num").alias("order_number"),
                "customer_key",
                "product_key",
                F.col("sls_order_dt").alias("order_date"),
                F.col("sls_ship_dt").alias("ship_date"),
                F.col("sls_due_dt").alias("due_date"),
                F.col("sls_sales").alias("revenue"),
                F.col("sls_quantity").alias("quantity_sold"),
                F.col("sls_price").alias("price"),
                (lacks_customer | lacks_product).alias("waits"),
            ),
        )

    def read(self) -> DataFrame:
        """One row per order line of all loads, with the keys known by now."""
        lines = self.lines.read()
        late = self.late_keys.read().groupBy(F.col("line_load").alias("load"), "line")
        late = late.agg(F.max("customer_key").alias("late_customer"), F.max("product_key").alias("late_product"))
        # Only waiting lines are joined; the others are read as they are.
        waited = lines.filter("waits").join(late, ["load", "line"], "left").withColumns(
            {
                "customer_key": F.coalesce("customer_key", "late_customer"),
                "product_key": F.coalesce("product_key", "late_product"),
            }
        )
        return lines.filter("not waits").select(*FACT_COLUMNS).unionAll(waited.select(*FACT_COLUMNS))
