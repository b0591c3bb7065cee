"""Composition of the layers from a folder of raw extracts.

These helpers build the silver and gold relations as lazy DataFrames over
one folder of raw tables, so a report can start from any layer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.operators.joins import BROADCAST_MAX_ROWS
from strata.plans import gold, silver
from strata.sources.raw import read_declared
from strata.sources.schemas import RAW_TABLES


class LazyFrames(Mapping):
    """Named DataFrames built on first use, so a job only plans what it reads."""

    def __init__(self, names: list[str], build: Callable[[str], DataFrame]):
        self._names = list(names)
        self._build = build
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._build(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def raw_tables(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """The six raw extracts under their declared schemas."""
    return LazyFrames(RAW_TABLES, lambda t: read_declared(spark, folder, t))


def silver_tables(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """The six silver relations over the raw extracts in ``folder``."""
    raw = raw_tables(spark, folder)
    return LazyFrames(list(silver.SILVER_MODELS), lambda t: silver.SILVER_MODELS[t](raw[t]))


class Gold:
    """Silver relations and the gold relations over them, built on first use.

    Reading ``silver`` costs nothing extra; the first access to a dimension
    or the fact stages both dimensions (their counts then decide whether the
    fact's key lookups broadcast them).  Already built relations, such as
    published views, can be passed in instead.
    """

    def __init__(
        self,
        silver: Mapping[str, DataFrame],
        *,
        dim_customer: DataFrame | None = None,
        dim_product: DataFrame | None = None,
        fact_sales: DataFrame | None = None,
    ):
        self.silver = silver
        self._given = {"dim_customer": dim_customer, "dim_product": dim_product, "fact_sales": fact_sales}
        self._built: dict | None = None
        self.dim_customer_rows: int | None = None
        self.dim_product_rows: int | None = None

    def _relation(self, name: str) -> DataFrame:
        if self._given[name] is not None:
            return self._given[name]
        if self._built is None:
            self._build()
        return self._built[name]

    def _build(self) -> None:
        s = self.silver
        dc, n_c = gold.numbered_dimension(
            gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
            gold.DIM_CUSTOMER_ORDER,
            "dim_customer_rows",
        )
        dp, n_p = gold.numbered_dimension(
            gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
            gold.DIM_PRODUCT_ORDER,
            "dim_product_rows",
        )
        fact = gold.fact_sales(
            s["crm_sales_details"], dc, dp, customer_rows_count=n_c, product_rows_count=n_p
        )
        self.dim_customer_rows, self.dim_product_rows = n_c, n_p
        self._built = {"dim_customer": dc, "dim_product": dp, "fact_sales": fact}

    @property
    def dim_customer(self) -> DataFrame:
        return self._relation("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self._relation("dim_product")

    @property
    def fact_sales(self) -> DataFrame:
        return self._relation("fact_sales")

    def small_customers(self) -> bool | None:
        return None if self.dim_customer_rows is None else self.dim_customer_rows <= BROADCAST_MAX_ROWS

    def small_products(self) -> bool | None:
        return None if self.dim_product_rows is None else self.dim_product_rows <= BROADCAST_MAX_ROWS


def gold_from_silver(s: Mapping[str, DataFrame]) -> Gold:
    """Silver relations with their gold relations, built when first read."""
    return Gold(s)


def gold_tables(spark: SparkSession, folder: str) -> Gold:
    """Gold relations over the raw extracts in ``folder``."""
    return gold_from_silver(silver_tables(spark, folder))
