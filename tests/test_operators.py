"""DataFrame operators on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import repair_validity
from strata.operators.joins import duplicate_key_rows, null_aware_not_in, orphans
from strata.operators.keys import with_surrogate_key
from strata.operators.ranking import current_rows, latest_per_key

D = datetime.date


def test_latest_per_key_null_date_wins(spark):
    rows = [
        (1, "Old", D(2024, 1, 1)),
        (1, "Ada", D(2024, 2, 1)),
        (2, "Dated", D(2024, 3, 1)),
        (2, "Undated", None),
        (None, "Nobody", None),
    ]
    df = spark.createDataFrame(rows, "id int, name string, d date")
    out = latest_per_key(df, ["id"], [F.col("d").desc_nulls_first(), F.col("name").asc_nulls_last()])
    assert sorted((r.id, r.name) for r in out.collect()) == [(1, "Ada"), (2, "Undated")]


def test_repair_validity_rules(spark):
    rows = [
        ("A", 1, D(2020, 5, 1), D(2019, 1, 1)),
        ("B", 2, D(2020, 1, 1), D(2020, 1, 15)),
        ("B", 3, D(2020, 3, 1), D(2018, 1, 1)),
        ("C", 4, D(2020, 1, 1), D(2020, 6, 1)),
        ("D", 5, D(2020, 1, 1), None),
        ("D", 6, D(2020, 1, 1), None),
        ("E", 7, D(2020, 1, 1), None),
        ("E", 8, None, None),
    ]
    df = spark.createDataFrame(rows, "k string, id int, s date, e date")
    out = {r.id: (r.s, r.e) for r in repair_validity(df, ["k"], "s", "e", ["id"]).collect()}
    assert out == {
        1: (D(2019, 1, 1), D(2020, 5, 1)),
        2: (D(2020, 1, 1), D(2020, 2, 29)),
        3: (D(2020, 3, 1), None),
        4: (D(2020, 1, 1), D(2020, 6, 1)),
        5: (D(2020, 1, 1), D(2019, 12, 31)),
        6: (D(2020, 1, 1), None),
        7: (D(2020, 1, 1), None),
        8: (None, None),
    }


def test_current_rows_keeps_ties_and_closed(spark):
    rows = [("A", 1, None), ("A", 2, None), ("B", 3, D(2020, 1, 1)), ("B", 4, D(2019, 1, 1)), (None, 5, None)]
    df = spark.createDataFrame(rows, "k string, id int, e date")
    assert sorted(r.id for r in current_rows(df, ["k"], "e").collect()) == [1, 2, 3]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7, 50])
def test_surrogate_key_matches_global_numbering(spark, rows_per_bucket):
    # Made-up rows with ties, NULLs in leading and later keys, and repeats.
    rows = [((i * 7) % 23 if i % 11 else None, f"k{(i * 13) % 17}" if i % 5 else None, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = ["a", "b", "c"]
    got = with_surrogate_key(df, order, rows_per_bucket=rows_per_bucket, samples_per_bucket=8)
    keys = sorted(r.surrogate_key for r in got.collect())
    assert keys == list(range(1, 301))
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    expect = df.withColumn("rn", F.row_number().over(w))
    # Rows equal on every ordering column are interchangeable, so compare
    # the multiset of (key, row) after collapsing ties to their key range.
    a = [(r.a, r.b, r.c, r.surrogate_key) for r in got.collect()]
    b = [(r.a, r.b, r.c, r.rn) for r in expect.collect()]
    group_a, group_b = {}, {}
    for x, y, z, k in a:
        group_a.setdefault((x, y, z), set()).add(k)
    for x, y, z, k in b:
        group_b.setdefault((x, y, z), set()).add(k)
    assert group_a == group_b


def test_surrogate_key_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert with_surrogate_key(df, ["a"]).count() == 0


def test_null_aware_not_in(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert sorted(r.k for r in null_aware_not_in(left, "k", spark.createDataFrame([(1,)], "x int"), "x").collect()) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "x int")
    assert null_aware_not_in(left, "k", with_null, "x").count() == 0
    empty = spark.createDataFrame([], "x int")
    assert null_aware_not_in(left, "k", empty, "x").count() == 3


def test_orphans_ignore_null_parents(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "x int")
    assert [r.k for r in orphans(left, "k", parent, "x").collect()] == [2]


def test_duplicate_key_rows_keeps_repeats(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d"), (3, "e"), (3, "f")]
    df = spark.createDataFrame(rows, "k int, v string")
    out = sorted(tuple(r) for r in duplicate_key_rows(df, ["k"]).collect())
    assert out == [(1, "a"), (1, "a"), (3, "e"), (3, "f")]
    assert duplicate_key_rows(df, ["k"]).columns == ["k", "v"]


def test_surrogate_key_sql_matches_dataframe_form(spark):
    from strata.operators.keys import surrogate_key_sql

    # Made-up rows with quotes and backslashes in text keys and NULL dates.
    rows = [
        (f"k'{i % 13}\\x" if i % 7 else None, D(2020, 1, 1 + i % 28) if i % 5 else None, i)
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "a string, d date, i int")
    df.createOrReplaceTempView("sk_rows")
    order = ["a", "d", "i"]
    sql = surrogate_key_sql("SELECT * FROM sk_rows", df.columns, order, "substring(a, 1, 3)")
    from_sql = spark.sql(sql)
    from_df = with_surrogate_key(df, order, rows_per_bucket=20, samples_per_bucket=8)
    assert from_sql.columns == from_df.columns
    assert sorted(tuple(r) for r in from_sql.collect()) == sorted(tuple(r) for r in from_df.collect())
    assert sorted(r.surrogate_key for r in from_sql.collect()) == list(range(1, 201))


def test_profiles_with_empty_reference_side(spark):
    from strata.plans import profiling

    # Made-up raw rows: one NULL category id, one product-less category table.
    cats = spark.createDataFrame([("AB_CD", "c", "s", "Yes"), (None, "c", "s", "No")], "id string, cat string, subcat string, maintenance string")
    no_products = spark.createDataFrame([], "prd_id bigint, prd_key string, prd_nm string, prd_cost string, prd_line string, prd_start_dt string, prd_end_dt string")
    assert [r.id for r in profiling.unused_categories(cats, no_products).collect()] == ["AB_CD"]
    demo = spark.createDataFrame([("AW00042", "x", "M"), ("AW000", "x", "F"), ("junk", "x", None)], "cid string, bdate string, gen string")
    no_customers = spark.createDataFrame([], "cst_id int")
    assert [r.cid_clean for r in profiling.unknown_demographic_ids(demo, no_customers).collect()] == [42]


def test_repair_validity_equals_plain_python(spark):
    # Made-up versions: one hot key with many versions, tied and NULL starts, and a NULL key.
    rows = []
    for k, n in [("HOT", 400), ("B", 3), ("C", 1), ("D", 2), (None, 3)]:
        for v in range(n):
            start = None if v % 97 == 5 else D(2000, 1, 1) + datetime.timedelta(days=(v * 3) // 2 % 90)
            end = None if v % 4 else D(1999, 1, 1) + datetime.timedelta(days=v)
            rows.append((k, len(rows), start, end))
    expected = set()
    for key in {r[0] for r in rows}:
        versions = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2] is None, r[2] or D(1, 1, 1), r[1]))
        for (_, i, start, end), following in zip(versions, [*versions[1:], None]):
            inverted = start is not None and end is not None and end < start
            if following and following[2]:
                end = following[2] - datetime.timedelta(days=1)
            elif inverted:
                start, end = (end, start) if len(versions) == 1 else (start, None)
            expected.add((key, i, start, end))
    df = spark.createDataFrame(rows, "k string, id int, s date, e date")
    got = repair_validity(df, ["k"], "s", "e", ["id"])
    assert got.columns == df.columns and got.count() == len(rows)
    assert {tuple(r) for r in got.collect()} == expected


def test_numbered_dimension_splits_identical_rows(spark):
    from strata.operators.keys import bucket_bounds
    from strata.plans.gold import numbered_dimension

    # Made-up dimension rows: one group of 300 identical rows and a few others.
    rows = [(1, "same")] * 300 + [(i, f"v{i}") for i in range(2, 40)]
    df = spark.createDataFrame(rows, "k int, v string")
    dim, total = numbered_dimension(df, ["k", "v"], "dim_rows_test")
    assert total == 338
    assert sorted(r.surrogate_key for r in dim.collect()) == list(range(1, 339))
    assert dim.columns == ["surrogate_key", "k", "v"]
    staged = df.withColumn("__row_id", F.monotonically_increasing_id())
    bounds = bucket_bounds(staged, ["k", "v", "__row_id"], rows_per_bucket=50, samples_per_bucket=16)
    # Several boundaries fall inside the identical group, so it is split.
    assert sum(1 for b in bounds if b[1] == 1 and b[3] == "same") >= 3
    first = {r.surrogate_key for r in dim.filter(F.col("k") == 1).collect()}
    assert first == set(range(1, 301))


def test_splittable_left_join_equals_left_join(spark):
    from strata.operators.joins import splittable_left_join

    # Made-up keys: a hot right key, unmatched left keys, NULL keys on both sides.
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, lv string")
    right = spark.createDataFrame([(1, "x")] * 50 + [(2, "y"), (9, "z"), (None, "q")], "rk int, rv string")
    got = splittable_left_join(left, right, "k", "rk")
    expect = left.join(right, left["k"] == right["rk"], "left")
    assert got.columns == expect.columns
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
