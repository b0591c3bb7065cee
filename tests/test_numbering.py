"""Surrogate keys of staged dimensions."""

from strata.plans.gold import numbered_dimension


def test_staged_keys_are_gap_free_and_ordered(spark):
    # Made-up rows with NULLs, ties.
    rows = [((i * 7) % 23 if i % 11 else None, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b int")
    numbered, total = numbered_dimension(df, ["a", "b"], "rows")
    got = sorted(tuple(r) for r in numbered.collect())
    assert total == 300
    assert [r[0] for r in got] == list(range(1, 301))
    last = float("inf")
    keys = [(last if a is None else a, b) for _, a, b in got]
    assert keys == sorted(keys)


def test_staged_plan_does_not_grow_with_the_rows(spark):
    def plan_lines(n):
        numbered, _ = numbered_dimension(spark.range(n).selectExpr("id as a"), ["a"], "rows")
        return len(numbered._jdf.queryExecution().optimizedPlan().toString().splitlines())

    assert plan_lines(10) == plan_lines(50_000)
