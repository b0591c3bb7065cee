"""Lasting keys and the growing fact: replays, stopped loads and late arrivals, on made-up rows."""

from __future__ import annotations

import datetime
import os

import pytest

from strata.plans.growing import GrowingFact, key_table, number_new_keys

SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
    "sls_sales int, sls_quantity int, sls_price int"
)


def _keys(table):
    return {r.natural_key: (r.surrogate_key, r.load) for r in table.read().collect()}


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_keys_last(spark, tmp_path):
    path = str(tmp_path / "keys")
    table = key_table(spark, path, "string")
    loads = {"2023": ["b", "a", "b", None], "2024": ["a", "c", "B", ""], "2025": ["c"]}
    for load in ["2023", "2024", "2023", "2025"]:
        number_new_keys(table, load, spark.createDataFrame([(k,) for k in loads[load]], "k string"))
    expected = {"a": (1, "2023"), "b": (2, "2023"), "": (3, "2024"), "B": (4, "2024"), "c": (5, "2024")}
    assert _keys(table) == expected
    before = _files(path)
    number_new_keys(key_table(spark, path, "string"), "2024", spark.createDataFrame([("new",)], "k string"))
    assert _files(path) == before
    with pytest.raises(ValueError):
        table.add("../2026", table.read())


def test_a_stopped_load_is_invisible_and_redone(spark, tmp_path):
    table = key_table(spark, str(tmp_path / "keys"), "int")
    number_new_keys(table, "one", spark.createDataFrame([(5,)], "k int"))
    # What a load leaves behind that stopped before its log entry.
    spark.createDataFrame([(9, 77)], "natural_key int, surrogate_key bigint").write.parquet(f"{table.path}/load=two")
    table = key_table(spark, table.path, "int")
    assert _keys(table) == {5: (1, "one")}
    number_new_keys(table, "two", spark.createDataFrame([(9,), (3,)], "k int"))
    assert _keys(table) == {5: (1, "one"), 3: (2, "two"), 9: (3, "two")}


def test_lines_get_their_keys_when_customer_or_product_arrives(spark, tmp_path):
    day = datetime.date(2024, 1, 1)

    def lines(*rows):
        return spark.createDataFrame([(o, p, c, day, day, None, 10, 1, 10) for o, p, c in rows], SALES)

    root = str(tmp_path)
    arrivals = {
        "1": ([1], ["x"], lines(("A", "x", 1), ("B", "y", 2), ("B", "y", 2), ("C", "z", None), ("D", None, 9))),
        "2": ([2], [], lines(("E", "y", 1))),
        "3": ([2], ["y"], lines(("F", "y", 2))),
    }

    def run(load, stop_before_lines=False):
        customers, products = key_table(spark, f"{root}/c", "int"), key_table(spark, f"{root}/p", "string")
        fact = GrowingFact(spark, f"{root}/fact", customers, products)
        new_customers, new_products, sales = arrivals[load]
        number_new_keys(customers, load, spark.createDataFrame([(k,) for k in new_customers], "k int"))
        number_new_keys(products, load, spark.createDataFrame([(k,) for k in new_products], "k string"))
        if stop_before_lines:
            fact.lines.add = lambda *_: (_ for _ in ()).throw(InterruptedError)
        fact.add(load, sales)
        return sorted(((r.order_number, r.customer_key, r.product_key, r.revenue) for r in fact.read().collect()), key=str)

    assert run("1") == [("A", 1, 1, 10), ("B", None, None, 10), ("B", None, None, 10), ("C", None, None, 10), ("D", None, None, 10)]
    first = _files(f"{root}/fact/lines/load=1")
    assert ("B", 2, None, 10) in run("2")
    with pytest.raises(InterruptedError):
        run("3", stop_before_lines=True)
    expected = [("A", 1, 1, 10), ("B", 2, 2, 10), ("B", 2, 2, 10), ("C", None, None, 10), ("D", None, None, 10), ("E", 1, 2, 10), ("F", 2, 2, 10)]
    assert run("3") == expected
    assert run("1") == run("3") == expected
    assert _files(f"{root}/fact/lines/load=1") == first
