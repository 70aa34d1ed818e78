"""Exact deduplication against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from spindlewise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, digest string, keep_id string"
TEXTS = ["a", "b", "", None, "a", "A", "a ", "long " * 50_000, "long " * 50_000, "é", "é", "c\n", "c"]


def rows(copies: int = 40):
    texts = TEXTS + ["hot text"] * copies
    return [(i, t, "clashing name", None) for i, t in enumerate(texts)]


def expected(data):
    groups = defaultdict(list)
    for i, text, *_ in data:
        groups[text or ""].append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_groups_equal_texts(spark):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA).repartition(5)
    assert found(exact_duplicates(docs, salts=3)) == expected(data)


def test_colliding_digests_are_told_apart_by_content(spark):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA).repartition(5)
    by_length = exact_duplicates(docs, digest=lambda text: F.length(text).cast("string"))
    assert found(by_length) == expected(data)


def test_normalised_texts(spark):
    docs = spark.createDataFrame([(1, "A b", "", ""), (2, "a  B", "", "")], SCHEMA)
    squeezed = exact_duplicates(docs, normalise=lambda t: F.regexp_replace(F.lower(t), " +", " "))
    assert {r.keep_id for r in squeezed.collect()} == {2}


def test_one_document_of_each_text_stays_with_its_columns(spark):
    data = rows()
    kept = drop_exact_duplicates(spark.createDataFrame(data, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest", "keep_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in expected(data).values()})


def test_empty_table_and_missing_ids(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "x", "", ""), (None, "x", "", ""), (3, "x", "", ""),
                                  (None, "y", "", "")], SCHEMA)
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept)
                 for r in exact_duplicates(docs).collect())
    assert got == [("3", "3", 3, True), ("None", "3", 3, False), ("None", "3", 3, False),
                   ("None", "None", 1, True)]


def test_repeated_rows_and_missing_ids_leave_one_row_of_each_text(spark):
    data = [(1, "x"), (1, "x"), (1, "y"), (2, "y"), (None, "z"), (None, "z"), (None, "x"), (None, "only"),
            (5, None), (4, ""), (None, "y")]
    kept = drop_exact_duplicates(spark.createDataFrame(data, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "x"), (2, "y"), (None, "z"), (None, "only"), (5, None)], key=str)
