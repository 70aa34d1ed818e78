"""Totals after inserts, deletes, revisions, repeated and broken commits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spindlewise.llm.byte_bpe import default_rank_path, encode_documents
from spindlewise.llm.token_rollups import COUNTED, commit_batch, document_token_totals, inserted, totals


def test_totals_follow_the_changes(spark, tmp_path):
    store = str(tmp_path / "store")
    assert totals(spark, store).count() == 0
    found = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, store).collect()}
    counts = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), ("b", None, "v1", 1), (None, "de", "v1", None)],
                                   "source string, lang string, tokenizer string, n_tokens long")
    assert commit_batch(spark, store, "first", inserted(counts))
    first = {("a", "en", "v1"): (2, 12), ("b", None, "v1"): (1, 1), (None, "de", "v1"): (1, 0)}
    assert found() == first
    assert not commit_batch(spark, store, "first", inserted(counts)) and found() == first

    changes = [(("a", "en", "v1", 5), ("a", "en", "v2", 4)),   # counted anew by another version
               (("a", "en", "v1", 7), ("a", "en", "v1", 9)),   # revised
               (("b", None, "v1", 1), None), (None, None)]     # deleted; no change at all
    frame = spark.createDataFrame(changes, f"before {COUNTED}, after {COUNTED}")
    counts.limit(1).write.parquet(f"{store}/deltas/stopped-before-its-marker")
    assert commit_batch(spark, store, "second/ü", frame)
    assert found() == {("a", "en", "v1"): (1, 9), ("a", "en", "v2"): (1, 4), (None, "de", "v1"): (1, 0)}
    assert commit_batch(spark, store, "none", frame.limit(0)) and len(found()) == 3


def test_totals_of_documents_equal_a_direct_count(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [("a", "en", "one two"), ("a", "en", None), ("a", None, ""), (None, "de", "drei"), ("a", "en", "one two")] * 3
    docs = spark.createDataFrame(rows, "source string, lang string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    exact = encode_documents(docs, rank_path=default_rank_path()).groupBy("source", "lang") \
        .agg(F.count(F.lit(1)), F.sum(F.size("token_ids")).cast("long"))
    got = document_token_totals(spark, str(tmp_path)).drop("tokenizer")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in exact.collect()}
