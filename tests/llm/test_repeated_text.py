"""Removed passages against a dictionary of every string."""

from __future__ import annotations

import hashlib
import random

from spindlewise.llm import repeated_text as repeated_text_module
from spindlewise.llm.repeated_text import blind_trie, repeated_text, sort_suffixes

SCHEMA = "doc_id long, text string, chunk string"


def expected(docs, length):
    holder = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            holder[string] = min(holder.get(string, doc), doc)
    rows = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if holder[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        rows.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(rows)


def texts():
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    shared = [prose(rng.randrange(30, 200)) for _ in range(6)]
    found = [None, "", "short", shared[0], "-" * 3000, "-" * 60, "ab" * 400, "ba" * 100, "x" + "-" * 49]
    for _ in range(80):
        parts = [prose(rng.randrange(0, 120)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        found.append("".join(parts))
    found += [found[20], found[20], found[21][:300] + "?" + found[21][300:], "é" * 80, "é" * 26, "\0" * 120, "\0" * 49]
    rng.shuffle(found)
    return list(enumerate(found))


def test_removed_bytes(spark):
    docs = texts()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA).repartition(4)
    for options in ({"chunk_bytes": 2000}, {"chunk_bytes": 1 << 20}, {"length": 24, "gram": 9, "chunk_bytes": 3000}):
        got = sorted(tuple(r) for r in repeated_text(frame, **options).collect())
        assert got == expected(docs, options.get("length", 50))


def test_suffixes_in_order():
    rng = random.Random(3)
    import numpy as np
    data = bytes(rng.choices(b"ab", k=4000)) + b"ab" * 300
    at = np.arange(len(data) - 50)
    order, group = sort_suffixes(data, at, 50)
    ranked = [data[i:i + 50] for i in at[order]]
    assert ranked == sorted(ranked)
    assert [a == b for a, b in zip(ranked, ranked[1:])] == (group[1:] == group[:-1]).tolist()


def test_blind_trie():
    rng = random.Random(4)
    for _ in range(200):
        strings = [bytes(rng.choices(b"abc", k=7)) for _ in range(rng.randrange(1, 60))]
        leaves = blind_trie(strings)
        assert [[strings[i] for i in leaf] for leaf in leaves] == [[s] * strings.count(s) for s in sorted(set(strings))]


def test_odd_tables(spark):
    long = "word and word " * 9
    docs = spark.createDataFrame([(5, long, ""), (5, long, ""), (None, long, ""), (6, long + "!", "")], SCHEMA)
    got = {(r.doc_id, r.n_removed) for r in repeated_text(docs).collect()}
    assert got == {(5, len(long)), (None, 0), (6, len(long))}
    assert repeated_text(docs.limit(0)).count() == 0
    assert {bytes(r.kept) for r in repeated_text(docs, keep_text=True).collect()} == {b"", long.encode(), b"!"}


def test_contents_are_compared_in_parts(spark, monkeypatch):
    import numpy as np
    grams = [np.sort(np.random.default_rng(i).integers(0, 500, 4000).astype(np.uint64)) for i in range(3)]
    cuts = list(zip(*repeated_text_module.gram_ranges(grams, 10)))
    assert len(cuts) == 10 and max(sum(last - first for first, last in cut) for cut in cuts) < 1400
    seen = [{int(g) for own, (first, last) in zip(grams, cut) for g in own[first:last]} for cut in cuts]
    assert sum(map(len, seen)) == len(set().union(*seen))  # equal grams meet in one part
    monkeypatch.setattr(repeated_text_module, "PART_BYTES", 3000)
    docs = texts()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    assert sorted(tuple(r) for r in repeated_text(frame, chunk_bytes=4000).collect()) == expected(docs, 50)
