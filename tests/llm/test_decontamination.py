"""Benchmark windows against a search that compares every pair of windows."""

from __future__ import annotations

import hashlib
import random
import re

from spindlewise.llm.decontamination import contamination, remove_benchmark_text

DOCS, ITEMS = "doc_id long, text string, found string", "item_id long, text string, found int"


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, size):
    own, hit, names = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        length = min(size, len(other))
        windows = {tuple(other[i:i + length]) for i in range(len(other) - length + 1)} if length else ()
        for i in range(len(own) - length + 1) if length else ():
            if tuple(own[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                names |= {str(item)} if item is not None else set()
    return (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))


def tables():
    rng = random.Random(8)
    vocabulary = ["aa", "b", "É1", "c", "dd", "中", "x9"]
    phrase = lambda n: rng.choice([" ", ", ", "\n- "]).join(rng.choices(vocabulary, k=n))
    items = [(i, phrase(rng.choice([2, 3, 5, 8, 20, 60]))) for i in range(12)]
    items += [(3, items[5][1]), (100, items[5][1]), (101, ""), (102, None), (103, "!?"), (None, phrase(9))]
    texts = [None, "", "...", "B", "É1é1 AA"] + [phrase(rng.randrange(1, 60)) for _ in range(60)]
    texts += [phrase(12) + " " + t.upper() + "." + phrase(4) for _, t in items if t]
    texts += [phrase(60_000), items[4][1] + "\0" + items[4][1]]
    return list(enumerate(texts)), items


def test_marked_words_and_items(spark):
    docs, items = tables()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS).repartition(3)
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)
    for size, block in ((10, 8 << 20), (4, 60)):
        got = {r.doc_id: tuple(r)[1:] for r in contamination(frame, bench, window_words=size, block_bytes=block).collect()}
        assert got == {i: expected(t, items, size) for i, t in docs}


def test_removal_of_documents_and_stretches(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"É Start. {item.upper()}! End é", "x"), (2, "clean text", "y"), (3, None, "z")], DOCS)
    bench = spark.createDataFrame([(1, item, 0)], ITEMS)
    dropped = remove_benchmark_text(docs, bench)
    assert dropped.columns == docs.columns and sorted(r.doc_id for r in dropped.collect()) == [2, 3]
    cut = {r.doc_id: r.text for r in remove_benchmark_text(docs, bench, whole_documents=False).collect()}
    assert cut == {1: "É Start. ! End é", 2: "clean text", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [r.contaminated for r in contamination(docs, none).collect()] == [False]
    assert contamination(docs.limit(0), none).count() == 0
