"""SimHash groups against fingerprints of plain loops and all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from spindlewise.llm.components import connected_components
from spindlewise.llm.simhash_dedup import drop_near_duplicates, linked_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string"


def slow_fingerprint(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    long = rng.choices(words, k=3000)
    found = [None, "", " \n ", "One", "one  ", "Two words É", "a b c", "A\tB\nc", "x" * 50_000]
    for _ in range(40):  # near copies: one word changed each
        copy = list(long)
        copy[rng.randrange(len(copy))] = "changed"
        found.append(" ".join(copy))
    return found + [" ".join(rng.choices(words, k=60)) for _ in range(60)] + [" ".join(long)] * 3


def test_groups_equal_those_of_all_pairs(spark):
    data = list(enumerate(texts(), start=7))
    prints = {i: slow_fingerprint(t) for i, t in data}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = components(prints, linked)
    assert len(set(groups.values())) < len(groups) - 20
    docs = spark.createDataFrame([(i, t, "clash") for i, t in data], SCHEMA).repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_every_close_pair_is_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for base in list(values)[:6]:  # dense clusters around some of them
        values |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    for bits in (1, 2, 3):
        expected = {frozenset((signed[a], signed[b])) for a in values for b in values
                    if a < b and (a ^ b).bit_count() <= bits}
        assert {frozenset(r) for r in linked_fingerprints(prints, bits).collect()} == expected


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    order = rng.sample(range(200), 200)
    edges = list(zip(order, order[1:])) + [(300, n) for n in range(301, 340)] + [(500, 500), (600, 601), (601, 600)]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(90)]
    proper = [e for e in edges if e[0] != e[1]]
    expected = components({n for e in proper for n in e}, proper)
    got = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long")).collect()
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d", ""), (4, "a b c d", ""), (4, "a b c d", "")], SCHEMA)
    assert [r.component_id for r in near_duplicates(docs).collect()] == [4, 4, 4]


def test_every_group_keeps_one_row_with_or_without_ids(spark):
    data = [(None, "clean and unique text", "a"), (None, "one two three", "b"), (None, "One two  three", "b"),
            (None, "one two three", "b"), (None, "some other words", "c"), (8, "some other words", "d"),
            (8, "some other words", "d"), (9, "some Other words", "c"), (3, "first of all", "e"),
            (3, "last of all", "f"), (2, "Last of all", "g"), (None, None, "h")]
    kept = drop_near_duplicates(spark.createDataFrame(data, SCHEMA).repartition(3))
    assert sorted(r.fingerprint for r in kept.collect()) == ["a", "b", "d", "e", "g", "h"]
