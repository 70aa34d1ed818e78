"""Each data-quality check with a passing and a failing input (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spindlewise.operators import checks as q


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_not_null(spark):
    d = df(spark, [(1,), (None,), (3,)], "x int")
    assert q.not_null(d, "x").count() == 1
    assert q.not_null(d.filter("x is not null"), "x").count() == 0


def test_unique(spark):
    d = df(spark, [(1,), (1,), (2,), (None,), (None,)], "x int")
    assert [tuple(r) for r in q.unique(d, "x").collect()] == [(1, 2)]
    assert q.unique(d.filter("x = 2"), "x").count() == 0


def test_accepted_values_list_and_table(spark):
    d = df(spark, [("084",), ("092",), ("092",), (None,)], "m string")
    assert [tuple(r) for r in q.accepted_values(d, "m", ["084"]).collect()] == [("092", 2)]
    roster = df(spark, [("084",), ("092",)], "code string")
    assert q.accepted_values(d, "m", roster).count() == 0


def test_accepted_range_inclusive_bounds(spark):
    d = df(spark, [(-1,), (0,), (100,), (101,), (None,)], "p int")
    assert sorted(r.p for r in q.accepted_range(d, "p", 0, 100).collect()) == [-1, 101]
    assert q.accepted_range(d, "p", -1, 101).count() == 0


def test_rejected_values(spark):
    d = df(spark, [("n/a",), ("n/a",), ("N/A",), ("1",)], "v string")
    assert [r.v for r in q.rejected_values(d, "v", ["n/a"]).collect()] == ["n/a"]
    assert q.rejected_values(d, "v", ["none"]).count() == 0


def test_expression_true(spark):
    d = df(spark, [(0.5, 0.5), (0.2, 0.7)], "a double, b double")
    assert q.expression_true(d, "abs(a + b - 1) < 1e-9").count() == 1


def test_not_empty_string_keeps_tabs(spark):
    d = df(spark, [("",), ("  ",), ("\t",), ("x",), (None,)], "v string")
    assert q.not_empty_string(d, "v").count() == 2


def test_at_least_one_and_not_constant(spark):
    d = df(spark, [("a", None), ("a", None), ("b", 1), ("c", 1), ("c", 2)], "g string, v int")
    assert [r.g for r in q.at_least_one(d, "v", ["g"]).collect()] == ["a"]
    assert sorted(r.g for r in q.not_constant(d, "v", ["g"]).collect()) == ["b"]


def test_not_null_proportion(spark):
    rows = [(i if i < 5 else None,) for i in range(10)]
    d = df(spark, rows, "x int")
    assert q.not_null_proportion(d, "x", 0.5).count() == 0
    assert q.not_null_proportion(d, "x", 0.9).count() == 1


def test_unique_combination_groups_nulls(spark):
    d = df(spark, [("m1", None), ("m1", None), ("m1", "p")], "a string, b string")
    assert [tuple(r) for r in q.unique_combination(d, ["a", "b"]).collect()] == [("m1", None, 2)]


def test_relationship(spark):
    child = df(spark, [(1,), (4,), (None,)], "id int")
    parent = df(spark, [(1,), (2,)], "id int")
    assert [r.id for r in q.relationship(child, "id", parent, "id").collect()] == [4]
    assert q.relationship(child, "id", parent, "id", child_where=F.col("id") < 3).count() == 0


def test_sequential(spark):
    d = df(spark, [("a", 1), ("a", 2), ("a", 4), ("b", 7)], "g string, n int")
    bad = q.sequential(d, "n", 1, ["g"]).collect()
    assert [(r.n, r.previous_n) for r in bad] == [(4, 2)]


def test_exclusive_ranges(spark):
    day = dt.date
    d = df(spark, [(1, day(2024, 1, 1), day(2024, 1, 5)), (1, day(2024, 1, 5), day(2024, 1, 9)),
                   (2, day(2024, 1, 1), day(2024, 1, 3)), (2, day(2024, 1, 4), day(2024, 1, 4))],
           "s int, lo date, hi date")
    assert q.exclusive_ranges(d, "lo", "hi", ["s"], "not_allowed").select("s").collect() == \
        [(2,), (2,)]
    assert q.exclusive_ranges(d, "lo", "hi", ["s"], "allowed", zero_length=True).count() == 0


def test_recency(spark):
    now = dt.datetime(2024, 1, 2)
    d = df(spark, [(now - dt.timedelta(hours=23),)], "t timestamp_ntz")
    limit = F.lit(now - dt.timedelta(days=1)).cast("timestamp_ntz")
    assert q.recency(d, "t", limit).count() == 0
    limit2 = F.lit(now - dt.timedelta(hours=1)).cast("timestamp_ntz")
    assert q.recency(d, "t", limit2).count() == 1


def test_equal_rowcount_and_fewer_rows(spark):
    a = df(spark, [("x",), ("x",), ("y",), ("z",)], "g string")
    b = df(spark, [("x",), ("y",), ("y",), ("w",)], "g string")
    eq = {r.g: r.diff for r in q.equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {"x": 1, "y": 1}
    fewer = {r.g: r.row_count_delta for r in q.fewer_rows(a, b, ["g"]).collect()}
    assert fewer == {"x": 1, "y": 0}
    assert sum(r.diff for r in q.equal_rowcount(a, a, ["g"]).collect()) == 0


def test_same_frequencies(spark):
    a = df(spark, [(1,), (2,), (2,)], "v int")
    b = df(spark, [(2,), (1,), (2,)], "v int")
    assert q.same_frequencies(a, "v", b, "v").count() == 0
    c = df(spark, [(1,), (1,), (2,)], "v int")
    assert q.same_frequencies(a, "v", c, "v").count() == 4


def test_equal_tables_precision(spark):
    a = df(spark, [("a", 1.00001234)], "id string, f double")
    b = df(spark, [("a", 1.00001299)], "id string, f double")
    assert q.equal_tables(a, b, precision=4).count() == 0
    assert q.equal_tables(a, b, precision=8).count() == 2


def test_quality_report_flags(spark):
    d = df(spark, [(1,), (None,)], "x int")
    rows = {r.check: (r.failures, r.should_warn, r.should_error)
            for r in q.quality_report({"nn": q.not_null(d, "x"),
                                       "ok": q.not_null(d.filter("x = 1"), "x")}).collect()}
    assert rows == {"nn": (1, True, True), "ok": (0, False, False)}


def test_rowcount_checks_counting_missing_groups(spark):
    a = df(spark, [("x",), ("z",)], "g string")
    b = df(spark, [("x",), ("w",)], "g string")
    got = {r.g: r.diff for r in q.equal_rowcount(a, b, ["g"], missing_as_zero=True).collect()}
    assert got == {"x": 0, "z": 1, "w": 1}


def test_sequential_calendar_steps(spark):
    t0 = dt.datetime(2024, 1, 1)
    d = df(spark, [(t0,), (t0 + dt.timedelta(hours=1),), (t0 + dt.timedelta(hours=3),)],
           "t timestamp_ntz")
    bad = q.sequential(d, "t", 1, part="hour").collect()
    assert [r.t for r in bad] == [t0 + dt.timedelta(hours=3)]
    assert q.sequential(d.limit(2), "t", 1, part="hour").count() == 0
