"""Held-out accuracy and defined results of the quality model."""

from __future__ import annotations

import random
import zlib

from spindlewise.llm.quality_classifier import drop_low_quality, learn_quality, score_quality

SCHEMA = "doc_id long, text string, label string, score double"


def corpus(n=600):
    """Made-up texts: good ones are plain words, bad ones hold marks or repeat a word."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randrange(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text, good = rng.choices(words, k=rng.randrange(20, 300)), i % 4 != 0
        if not good:
            text = [w + " |" for w in text] if i % 8 else [text[0]] * 40 + text
        docs.append((i, " ".join(text), "clash", 0.5))
        labels.append((i, int(good)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = corpus()
    frame = spark.createDataFrame(docs, SCHEMA)
    model = learn_quality(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = score_quality(frame, model).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r.predicted == dict(labels)[r.doc_id] for r in rows if r.held_out]
    assert sum(unseen) / len(unseen) > 0.95
    kept = drop_low_quality(frame, model)
    assert kept.columns == frame.columns and kept.count() == sum(r.predicted for r in rows)


def test_held_out_labels_are_not_learnt(spark):
    docs, labels = corpus(200)
    frame = spark.createDataFrame(docs, SCHEMA)
    flipped = [(i, 1 - q if zlib.crc32(str(i).encode()) % 3 == 1 else q) for i, q in labels]
    scores = [{r.doc_id: r.score for r in score_quality(frame, learn_quality(
        frame, spark.createDataFrame(own, "doc_id long, quality int"))).collect()} for own in (labels, flipped)]
    assert scores[0] == scores[1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 0.0), (2, "", "", 0.0), (None, "!! " * 60_000, "", 0.0), (7, "b", "", 0.0)], SCHEMA)
    for labels, score in (([], 0.5), ([(7, 1)], 1.0), ([(2, None), (None, 1), (2, 7)], 0.5)):
        model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(r.score, 6) for r in score_quality(docs, model).collect()} == {score}
    assert score_quality(docs.limit(0), model).count() == 0
