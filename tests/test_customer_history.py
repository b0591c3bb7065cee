"""Customer versions: changes only, missing dates last, repeats without effect."""

from __future__ import annotations

from datetime import date

from strata.plans.silver import customer_history, silver_customers

COLUMNS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date string"


def test_versions_and_validity(spark):
    # Customers made up for the test.
    rows = [
        (1, "AW1", "Ann ", "Lee", "S", "F", "2020-01-01"),
        (1, "AW1", "Ann", "Lee", "s", "F", "2020-02-01"),  # no change after cleaning
        (1, "AW1", "Ann", "Ray", "M", "F", "2020-03-01"),
        (1, "AW1", "Ann", "Ray", "M", "F", "2020-03-01"),  # repeated row
        (1, "AW1", "Ann", None, "M", "F", None),  # undated: last
        (2, "AW2", None, None, None, None, "not a date"),
        (None, "AW3", "Bo", "Ek", "S", "M", "2020-01-01"),
    ]
    raw = spark.createDataFrame(rows, COLUMNS)
    found = [
        (r.cst_id, r.version, r.cst_lastname, r.valid_from, r.valid_to, r.is_current)
        for r in customer_history(raw).orderBy("cst_id", "version").collect()
    ]
    assert found == [
        (1, 1, "Lee", date(2020, 1, 1), date(2020, 2, 29), False),
        (1, 2, "Ray", date(2020, 3, 1), None, False),
        (1, 3, None, None, None, True),
        (2, 1, None, None, None, True),
    ]


def test_current_version_is_the_silver_row(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/crm_cust_info.parquet")
    current = customer_history(raw).filter("is_current").drop("version", "valid_from", "valid_to", "is_current")
    silver = silver_customers(raw).drop("cst_create_date")
    assert current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()
