"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import re

from spindlewise.llm.url_filter import RULE_SCHEMA, SITE_RULES, judge_urls

URLS = [
    "http://www.example.com/en/1", "https://WWW.Example.com/en/x?q=/fr/", "http://example.com/en/",
    "http://a.example.com/en/?x", "http://a.example.com/english", "http://example.com/en",
    "http://notexample.com/en/", "http://b.net/es/1#/fr/", "http://net/fr/", "http://net", "x://c.com",
    "http://c.com?x=/", "http://c.com/", "http://xcom/", "no scheme", "", None, "://", "http:///en/",
    "http://a..com//en//", "http://c.com/" + "d/" * 300, "http://shop.org/a/b.html", "http://shop.org/a/c",
    "http://shop.org/a/b.html", "a://b.net/fr/://www.example.com/en/", "http://b.net\n/es/\n", "http://b.net/es/\n2",
]
MORE_RULES = [("shop.org", "/a/b", "block"), ("SHOP.org", None, "allow"), ("org", "/a/bb", "block"),
              (None, "/a/", "block"), ("", "/", "block")]


def judge(url, rules, otherwise="allow"):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + (p or "")), len(h), v == "block", h.lower() + (p or ""), v) for h, p, v in rules
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, 0, None, otherwise))
    return host, path, best[3], best[4]


def check(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)],
                                  "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()}
    assert got == {i: judge(u, rules) for i, u in enumerate(URLS)}


def test_site_rules(spark):
    check(spark, SITE_RULES)


def test_rules_without_path_and_with_partial_names(spark):
    check(spark, SITE_RULES + MORE_RULES)


def test_no_rules_no_pages_and_repeated_rows(spark):
    none = spark.createDataFrame([], RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://b.net/fr/")] * 3 + [(None, "http://b.net/fr/")], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, none, otherwise="block").collect()} == {"block"}
    assert judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE_SCHEMA)).count() == 4
    assert judge_urls(pages.limit(0), none).count() == 0


def test_very_long_paths_and_hosts(spark):
    urls = ["http://b.net/fr/" + "x/" * 20_000, "http://" + "a." * 20_000 + "b.net/fr/", "http://b.net" + "/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame([("b.net", "/fr/", "block")], RULE_SCHEMA)).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "allow"]
