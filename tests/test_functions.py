"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from strata.functions import (
    decode,
    extract_int,
    impute_factor,
    impute_total,
    normalize_synonyms,
    parse_compact_date,
    parse_int,
    parse_iso_date,
    reconcile,
    repair_sign,
    trim_spaces,
)
from strata.plans.silver import COUNTRY, DEMOGRAPHIC_ID_PREFIX, ERP_GENDER, LOCATION_ID_PREFIX, PRODUCT_LINE

D = datetime.date


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_spaces_only(spark):
    got = one_col(spark, [" a ", "\tb\t", "c ", None, "   "], trim_spaces)
    assert got == ["a", "\tb\t", "c ", None, ""]


def test_iso_dates(spark):
    vals = ["2024-02-29", " 2024-1-5 ", "2023-02-29", "2024/01/05", "05.01.2024", "2024-01-05\n", None, "", "2024-13-01"]
    got = one_col(spark, vals, parse_iso_date)
    assert got == [D(2024, 2, 29), D(2024, 1, 5), None, None, None, None, None, None, None]


def test_compact_dates(spark):
    vals = ["20240229", "0", "32154", None, "20241340", " 2024010", "2024010a", "20230229"]
    got = one_col(spark, vals, parse_compact_date)
    assert got == [D(2024, 2, 29), None, None, None, None, None, None, None]


def test_parse_int(spark):
    vals = ["12", " 7 ", "-3", "12.50", "n/a", "", None, "99999999999", "+5"]
    assert one_col(spark, vals, parse_int) == [12, 7, -3, None, None, None, None, None, None]


def test_demographic_and_location_ids(spark):
    demo = ["NASAW00000042", "NASNASAW042", "AW42", "42", "AW000", "AW-0000000042", None]
    assert one_col(spark, demo, lambda c: extract_int(c, DEMOGRAPHIC_ID_PREFIX)) == [42, 42, 42, 42, None, -42, None]
    loc = ["AW-00000420", "AW42", "AW-0"]
    assert one_col(spark, loc, lambda c: extract_int(c, LOCATION_ID_PREFIX)) == [420, None, None]


def test_code_tables(spark):
    marital = one_col(spark, [" m ", "S", " D ", "", None], lambda c: decode(c, {"M": "Married", "S": "Single"}))
    assert marital == ["Married", "Single", " D ", "", None]
    line = one_col(spark, ["R ", "m", " ", None, "X"], lambda c: decode(c, PRODUCT_LINE, fold_case=False, fallback="trimmed"))
    assert line == ["Road", "m", "", None, "X"]
    gen = one_col(spark, [" male ", " ", " x ", "FEMALE", None], lambda c: normalize_synonyms(c, ERP_GENDER))
    assert gen == ["Male", None, "x", "Female", None]
    cntry = one_col(spark, [" us ", "de", " ", "Deutschland", "UNITED STATES OF AMERICA"], lambda c: normalize_synonyms(c, COUNTRY))
    assert cntry == ["United States", "Germany", None, "Deutschland", "UNITED STATES OF AMERICA"]


def test_reconcile(spark):
    rows = [(None, "Male"), ("Male", None), ("Male", "Male"), ("Male", "Female"), (None, None), ("male", "Male")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(reconcile(F.col("a"), F.col("b"))).collect()]
    assert got == ["Male", "Male", "Male", None, None, None]


def test_measure_repair(spark):
    rows = [
        (-20, 2, -10),
        (None, 3, -7),
        (21, None, 7),
        (21, 3, None),
        (22, None, 7),
        (21, None, None),
        (0, 2, 10),
        (21, None, 0),
        (21, 3, 0),
        (None, 70000, 70000),
    ]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    s, q, p = repair_sign("s"), repair_sign("q"), repair_sign("p")
    out = df.select(impute_total(s, q, p), impute_factor(q, s, p), impute_factor(p, s, q)).collect()
    assert [tuple(r) for r in out] == [
        (20, 2, 10),
        (21, 3, 7),
        (21, 3, 7),
        (21, 3, 7),
        (22, None, 7),
        (21, None, None),
        (0, 2, 10),
        (21, None, 0),
        (21, 3, 0),
        (None, 70000, 70000),
    ]


def test_strict_parsing_raises_on_bad_text(spark):
    import pytest

    from strata.functions.numbers import parse_int as pi

    good = one_col(spark, ["2024-02-29", None], lambda c: parse_iso_date(c, strict=True))
    assert good == [D(2024, 2, 29), None]
    assert one_col(spark, ["20240229", "0", None], lambda c: parse_compact_date(c, strict=True)) == [D(2024, 2, 29), None, None]
    assert one_col(spark, [" 12 ", None], lambda c: pi(c, strict=True)) == [12, None]
    for values, expr in [
        (["2024-02-30"], lambda c: parse_iso_date(c, strict=True)),
        (["20241340"], lambda c: parse_compact_date(c, strict=True)),
        (["n/a"], lambda c: pi(c, strict=True)),
        (["AW000"], lambda c: extract_int(c, DEMOGRAPHIC_ID_PREFIX, strict=True)),
    ]:
        with pytest.raises(Exception):
            one_col(spark, values, expr)


def test_measures_beyond_32_bits_are_null(spark):
    from strata.functions.measures import repair_measures

    rows = [(-(2**31), None, 1), (-(2**31), None, 2), (None, 2**30, 2)]
    df = spark.createDataFrame(rows, "s int, q int, p int").select(*[c.alias(n) for c, n in zip(repair_measures("s", "q", "p"), "sqp")])
    assert [tuple(r) for r in df.collect()] == [(None, None, 1), (None, 2**30, 2), (None, 2**30, 2)]
