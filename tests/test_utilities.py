"""Table utilities and column helpers on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from spindlewise.functions.geo import haversine
from spindlewise.functions.keys import safe_add, safe_divide, surrogate_key
from spindlewise.functions.web import url_host, url_parameter, url_path
from spindlewise.operators.checks import exclusive_ranges
from spindlewise.operators.series import date_spine, number_series
from spindlewise.sources.catalog import like_to_regex, scan_by_pattern


def test_scan_by_pattern(spark, tmp_path):
    for i, day in enumerate(["20240101", "20240102", "20240103"]):
        spark.createDataFrame([(i * 2, "x"), (i * 2 + 1, "y")], "user_id int, event string") \
            .write.parquet(str(tmp_path / f"events_{day}.parquet"))
    spark.createDataFrame([(1,)], "x int").write.parquet(str(tmp_path / "other.parquet"))
    out = scan_by_pattern(spark, str(tmp_path), "EVENTS_%")
    assert out.count() == 6 and out.columns[0] == "source_relation"
    assert like_to_regex("a_b%") == "^a.b.*$"


def test_series(spark):
    assert [x.generated_number for x in number_series(spark, 10).collect()] == list(range(1, 11))
    days = [x.date_day for x in date_spine(spark, "day", "2024-01-01", "2024-01-10").collect()]
    assert days[0] == dt.date(2024, 1, 1) and len(days) == 9


def test_surrogate_key_and_safe_arithmetic(spark):
    d = spark.createDataFrame([("a", "b", "c", None, None, 6, 0)],
                              "c1 string, c2 string, c3 string, n1 int, n2 int, num int, den int")
    x = d.select(surrogate_key("c1", "c2", "c3").alias("k"), surrogate_key("n1").alias("kn"),
                 safe_add("n1", "n2").alias("s"), (safe_add("n1") - safe_add("n2") - 2).alias("d"),
                 safe_divide("num", "den").alias("q")).first()
    assert x.k == "7b193b3d33184464106f41ddf733783b"
    assert (x.s, x.d, x.q) == (0, -2, None)


def test_haversine(spark):
    d = spark.createDataFrame([(48.864716, 2.349014, 52.517037, 13.38886)],
                              "a double, b double, c double, e double")
    x = d.select(haversine("a", "b", "c", "e").alias("mi"),
                 haversine("a", "b", "c", "e", unit="km").alias("km")).first()
    assert round(x.mi) == 545 and round(x.km) == round(x.mi * 1.60934)


def test_url_parts(spark):
    urls = ["https://www.example.com/shop/item?utm_source=news&ref=abc#top",
            "example.com", "android-app://com.app/path?xref=9", "http://h.io?ref=", None]
    d = spark.createDataFrame([(u,) for u in urls], "url string")
    out = d.select(url_host("url").alias("h"), url_path("url").alias("p"),
                   url_parameter("url", "utm_source").alias("u"),
                   url_parameter("url", "ref").alias("r")).collect()
    assert tuple(out[0]) == ("www.example.com", "shop/item", "news", "abc#top")
    assert tuple(out[1]) == ("example.com", "example.com", None, None)
    # the path rule strips only http and https, so the android-app scheme stays in the path
    assert tuple(out[2]) == ("com.app", "/com.app/path", None, "9")
    assert tuple(out[3]) == ("h.io", "", None, None)
    assert tuple(out[4]) == (None, None, None, None)


def test_open_range_comes_after_a_closed_one_with_its_start(spark):
    ranges = spark.createDataFrame([(1, 10, None), (1, 10, 10), (1, 5, 10)], "k int, low int, high int")
    found = exclusive_ranges(ranges, "low", "high", ["k"], gaps="not_allowed", zero_length=True)
    assert [(r.low, r.high, r.next_low) for r in found.collect()] == [(10, None, None)]
