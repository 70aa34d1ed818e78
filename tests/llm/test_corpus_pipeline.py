"""The cleaning stages one after the other on a small corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_odd_rows_pass_through_all_stages(spark, tmp_path):
    """Missing texts and ids, repeated rows, an empty table and columns with the stages' own names."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, _found int, key int"
    rows = [(1, None), (2, ""), (None, "a b c"), (None, "a b c"), (3, "d e f"), (3, "d e f"), (4, "x " * 50_000)]
    spark.createDataFrame([(1, 1), (4, 1), (99, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/a/labels.parquet")
    spark.createDataFrame([(1, None), (None, "q r s")], "item_id long, text string").write.parquet(f"{tmp_path}/a/benchmark.parquet")
    spark.createDataFrame([(i, t, "en", None, 0, "f", 1, 2) for i, t in rows], columns).write.parquet(f"{tmp_path}/a/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/a/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        kept = stage(spark, docs, f"{tmp_path}/a")
        assert set(docs.columns) <= set(kept.columns), name
        assert stage(spark, docs.limit(0), f"{tmp_path}/a").count() == 0, name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    left = sorted(((r.doc_id or 0, (r.text or "")[:5]) for r in docs.collect()))
    assert left == [(0, "a b c"), (2, ""), (3, "d e f"), (4, "x x x")]
    quality = corpus_pipeline.keep_good_text(spark, spark.read.parquet(f"{tmp_path}/a/documents.parquet"), f"{tmp_path}/a")
    assert quality.columns == columns.replace(",", "").split()[::2] and quality.count() <= len(rows)


def test_stages_drop_what_they_should(spark, tmp_path):
    """Made-up documents: good text, marked junk, copies, near copies and benchmark passages."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randrange(3, 9))) for _ in range(900)]
    text = lambda n=400: " ".join(rng.choices(words, k=n))
    clean = {i: text() for i in range(150)}
    junk = {i: text().replace(" ", " | ") for i in range(150, 250)}
    passage = text(30)
    copies, near = {250: clean[3], 251: clean[3]}, {252: clean[5] + " end"}
    leaks = {253: text(50) + " " + passage + " " + text(50)}
    rows = [(i, t, "en", "s", len(t)) for i, t in {**clean, **junk, **copies, **near, **leaks}.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(250)], "doc_id long, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    ids = {r.doc_id for r in kept.collect()}
    assert ids == (set(clean) - {3}) | {251}
