"""Archives: round trips of odd payloads, revisits, and the order of the index."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from spindlewise.llm.web_archive import BORDER, capture_index, merged, read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string"


def pages():
    # made-up pages, some of which hold the text that parts records
    long = "x" * 99 + "é"
    odd = ["", None, "a" * 99, "a" * 100, long, f"{BORDER}1\r\nWARC-Type: response\r\n\r\n" * 9, BORDER, "\r\n\r\n" * 40,
           "\r\n", "\0" * 200, "中" * 50_000, "WARC/1.1\r\n" * 20]
    rows = [(i, f"https://h{i % 3}.example.com/p/{i}?q=1#f", html) for i, html in enumerate(odd * 3)]
    return rows + [(100, None, long), (101, "no host", long), (102, "http://a b\r\nX: y", "z"), (None, "http://a/", long),
                   (3, "http://a/", "a" * 100)]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = page is not None and len(data) >= 100 and first[html] < page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                    first[html] if again else None))
    return sorted(out, key=str)


def test_pages_come_back_from_their_archives(spark, tmp_path):
    frame = spark.createDataFrame([(*row, "clash") for row in pages()], PAGES).repartition(3)
    write_archives(frame, f"{tmp_path}/a")
    got = read_archives(spark, f"{tmp_path}/a").select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(pages())


def test_index_is_in_global_order(spark, tmp_path):
    write_archives(spark.createDataFrame([(*row, "") for row in pages()], PAGES).repartition(5), f"{tmp_path}/a")
    index = capture_index(read_archives(spark, f"{tmp_path}/a"), run_captures=7)
    rows = index.withColumn("part", F.spark_partition_id()).collect()
    keys = [(r.url_key, r.captured_at, r.page_id is not None, len(r.page_id or ""), r.page_id or "") for r in rows]
    assert len(rows) == len(pages()) and keys == sorted(keys) and len({r.part for r in rows}) > 2
    assert {r.url_key for r in rows if r.page_id == "4"} == {"com,example,h1)/p/4?q=1#f"}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/a")
    assert capture_index(read_archives(spark, f"{tmp_path}/a")).count() == 0


def test_merge_of_runs():
    rng = random.Random(3)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert list(merged(runs)) == sorted(row for run in runs for row in run)
