"""The sales imputation audit against a line-by-line count in plain Python."""

from __future__ import annotations

from strata.plans.profiling import silver_sales_imputation_audit
from strata.sources.schemas import raw_schema

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Made-up order lines (sales, quantity, price) covering every repair path.
MEASURES = [
    (100, 2, 50),  # clean
    (-100, 2, 50),  # negative total
    (100, -4, 25),  # negative quantity
    (None, 3, 7),  # total filled from the product
    (None, -3, 7),  # total filled after a sign repair
    (None, 70000, 70000),  # product overflows: total stays missing
    (90, None, 30),  # quantity filled exactly
    (91, None, 30),  # quantity not a whole number: stays missing
    (90, None, 0),  # zero price: quantity stays missing
    (90, 3, None),  # price filled exactly
    (90, 0, None),  # zero quantity: price stays missing
    (None, None, 5),  # two missing: nothing can be filled
    (None, None, None),
    (INT_MIN, 1, 1),  # no 32-bit absolute value: stays missing
    (12, 2, INT_MIN),  # price not NULL, so not filled
    (INT_MIN, None, 2),  # quantity filled, total without a 32-bit value
    (INT_MAX, 1, INT_MAX),  # kept as is, totals disagree
    (100, 2, 50),  # repeated line
]


def _silver(s, q, p):
    def narrow(v):
        return None if v is None or v > INT_MAX else v

    raw = (s, q, p)
    s, q, p = (None if v is None else abs(v) for v in raw)
    fixed = tuple(map(narrow, (s, q, p)))
    if raw.count(None) == 1:
        if s is None:
            s = q * p
        elif q is None:
            q = s // p if p and s % p == 0 else None
        else:
            p = s // q if q and s % q == 0 else None
    return fixed, tuple(map(narrow, (s, q, p)))


def _expected():
    out = []
    for i, name in enumerate(["sales", "quantity", "price"]):
        counts = [len(MEASURES), 0, 0, 0, 0, 0]
        for raw in MEASURES:
            fixed, silver = _silver(*raw)
            consistent = None not in silver and silver[0] == silver[1] * silver[2]
            filled = fixed[i] is None and silver[i] is not None
            counts[1] += fixed[i] is None
            counts[2] += raw[i] is not None and raw[i] < 0
            counts[3] += filled
            counts[4] += silver[i] is None
            counts[5] += filled and consistent
        out.append((name, *counts))
    return sorted(out)


def test_audit_matches_line_by_line_count(spark):
    rows = [(f"SO{i}", "BK-R93R-62", 11000, "20130101", "20130108", "20130113", *m) for i, m in enumerate(MEASURES)]
    sales = spark.createDataFrame(rows, raw_schema("crm_sales_details"))
    got = sorted(tuple(r) for r in silver_sales_imputation_audit(sales).collect())
    assert got == _expected()


def test_audit_of_no_lines_is_zero(spark):
    sales = spark.createDataFrame([], raw_schema("crm_sales_details"))
    got = sorted(tuple(r) for r in silver_sales_imputation_audit(sales).collect())
    assert got == [(m, 0, 0, 0, 0, 0, 0) for m in ["price", "quantity", "sales"]]
