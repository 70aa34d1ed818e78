"""Weights, scores and draws against a plain computation with one CRC-32 per n-gram."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from spindlewise.llm import importance_resampling
from spindlewise.llm.importance_resampling import checksums, draw_documents, importance_ranks

DOCS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, score int"


def buckets_of(text, longest, buckets):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(docs, items, longest=2, buckets=10_000, share=25, least=20):
    own = [(i, *buckets_of(text, longest, buckets)) for i, text in docs]
    s, t = Counter(b for *_, found in own for b in found), Counter(
        b for _, text in items for b in buckets_of(text, longest, buckets)[1])
    rows = []
    for i, n_words, found in own:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): n for n, r in enumerate(fit[:len(fit) * share // 100], 1)}
    return sorted(((r[0], *r[2:], ranks.get(id(r))) for r in rows), key=str)


def tables():
    rng = random.Random(5)
    vocabulary = ["aa", "b", "É1", "c", "Dd", "中" * 40, "x9", "long" * 90]
    phrase = lambda n: rng.choice([" ", ", ", "\n- "]).join(rng.choices(vocabulary, k=n))
    docs = [(i, phrase(rng.randrange(1, 80))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "!?"), (103, phrase(5000)), (None, phrase(30)), (7, docs[7][1]), (7, docs[7][1])]
    return docs, [(1, phrase(40)), (2, None), (2, ""), (None, "aa É1 aa")]


@pytest.mark.parametrize("tile_words, longest", [(100_000, 2), (7, 3)])
def test_every_document_has_its_weight_score_and_rank(spark, monkeypatch, tile_words, longest):
    docs, items = tables()
    monkeypatch.setattr(importance_resampling, "TILE_WORDS", tile_words)
    got = importance_ranks(spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS).repartition(3),
                           spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), max_words=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, longest)


def test_checksums_of_long_words():
    rng = random.Random(3)
    words = [bytes(rng.choices(range(97, 123), k=rng.choice([1, 2, 9, 63, 64, 65, 128, 129, 5000]))) for _ in range(90)]
    for size, sums in enumerate(checksums(words, 4), 1):
        assert sums.tolist() == [zlib.crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]


def test_drawn_documents_keep_their_columns(spark):
    docs, items = tables()
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs[:80]], DOCS)
    drawn = draw_documents(frame, spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS))
    wanted = [r[0] for r in expected(docs[:80], items) if r[-1]]
    assert drawn.columns == frame.columns and sorted(r.doc_id for r in drawn.collect()) == sorted(wanted)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a " * 30, "x")] * 4, DOCS), spark.createDataFrame([], ITEMS)
    assert sorted(r["rank"] or 0 for r in importance_ranks(docs, none).collect()) == [0, 0, 0, 1]
    assert importance_ranks(docs.limit(0), none).count() == 0
