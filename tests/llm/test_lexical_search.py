"""Search results against scores computed term by term for every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from spindlewise.llm import lexical_search
from spindlewise.llm.lexical_search import search

DOCS, ITEMS = "doc_id long, text string, rank int", "item_id string, text string, score int"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, top):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in asked.items():
        found = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score and i is not None:
                found.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=str)


def tables():
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "abcdÉ中" for b in "01xy"]
    phrase = lambda n: rng.choice([" ", ", ", "\n- "]).join(w.upper() if rng.random() < .2 else w for w in rng.choices(vocabulary, k=n))
    docs = [(i, phrase(rng.choice([1, 2, 5, 40, 90]))) for i in range(400)]
    docs += [(i + 1000, docs[i][1]) for i in range(60)]  # ties
    docs += [(1, docs[1][1]), (None, phrase(9)), (2000, None), (2001, ""), (2002, "?!"), (2003, phrase(3000))]
    items = [(str(i), phrase(rng.choice([1, 4, 30]))) for i in range(12)]
    return docs, items + [("3", phrase(2)), ("12", "unheard of"), ("13", None), ("14", "--"), (None, phrase(3))]


@pytest.mark.parametrize("top, tiles, block", [(50, {}, 1 << 20), (3, {"TILE_DOCS": 5, "TILE_TERMS": 4, "TILE_WORDS": 7}, 60)])
def test_results_and_ties(spark, monkeypatch, top, tiles, block):
    docs, items = tables()
    for name, value in tiles.items():
        monkeypatch.setattr(lexical_search, name, value)
    got = search(spark.createDataFrame([(i, t, 0) for i, t in docs], DOCS).repartition(3),
                 spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), top, block_bytes=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, top)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([("1", "a", 0)], ITEMS)
    assert search(docs, items.limit(0)).count() == 0
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items).count() == 1
