"""The byte model against a tree that is built node by node, the word model against a loop."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import exp, isclose, lgamma, log, log10

from spindlewise.llm.text_likelihood import DEPTH, score_texts

SCHEMA = "doc_id long, text string, chunk string"


def choices(text):
    """Context, bits so far and next bit of every binary choice of a text and its end."""
    data = b"\xff" * DEPTH + (text or "").encode() + b"\xff"
    for i in range(DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        for at in range(8):
            yield data[i - DEPTH:i], bits[:at], int(bits[at])


class SlowTree:
    def __init__(self, texts):
        self.counts, self.children, self.known = Counter(), {}, {}
        for text in texts:
            for context, bits, bit in choices(text):
                for depth in range(DEPTH + 1):
                    node = context[DEPTH - depth:], bits
                    self.counts[node, bit] += 1
                    if depth < DEPTH:
                        self.children.setdefault(node, set()).add((context[DEPTH - depth - 1:], bits))

    def own(self, node):
        a, b = self.counts[node, 0], self.counts[node, 1]
        return lgamma(a + .5) + lgamma(b + .5) - 2 * lgamma(.5) - lgamma(a + b + 1)

    def both(self, node):
        if len(node[0]) == DEPTH:
            return self.own(node)
        if node not in self.known:
            own, deeper = self.own(node), sum(self.both(c) for c in self.children.get(node, ()))
            high = max(own, deeper)
            self.known[node] = high + log(exp(own - high) + exp(deeper - high)) - log(2)
        return self.known[node]

    def chance(self, context, bits, bit, depth=0):
        node = context[DEPTH - depth:], bits
        total = self.counts[node, 0] + self.counts[node, 1]
        own = (self.counts[node, bit] + .5) / (total + 1)
        deeper = context[DEPTH - depth - 1:], bits
        if depth == DEPTH or not self.counts[deeper, 0] + self.counts[deeper, 1]:
            return own
        share = exp(self.own(node) - log(2) - self.both(node))
        return share * own + (1 - share) * self.chance(context, bits, bit, depth + 1)


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(docs):
    unseen = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    tokens = {i: [w for w in lowered(t).replace("\t", " ").replace("\n", " ").split(" ") if w] + [None] for i, t in docs}
    counts = Counter(w for i, _ in docs if not unseen[i] for w in tokens[i])
    total, tree = sum(counts.values()), SlowTree([t for i, t in docs if not unseen[i]])
    for i, text in docs:
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        score = sum(log10(tree.chance(*choice)) for choice in choices(text))
        yield i, (unseen[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total), base, score


def check(spark, docs, **options):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    got = {r.doc_id: r for r in score_texts(frame, **options).collect()}
    assert len(got) == len(docs)
    for i, exact, base, score in expected(docs):
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == exact
        assert isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert isclose(row.score, score, rel_tol=1e-5, abs_tol=1e-5)


def test_scores(spark):
    rng = random.Random(2)
    words = ["the", "The", "cat", "sat", "é", "x\ty", "\n", "over", "a b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "zebra " * 300), (63, "日本"), (64, "\0\0"), (65, "unseen words only")]
    check(spark, docs)
    check(spark, docs, chunk_bytes=300)


def test_texts_like_the_corpus_score_higher(spark):
    """Made-up words: held-out texts of the same words beat the same letters shuffled."""
    rng = random.Random(7)
    parts = ["ba", "lo", "ti", "ren", "sho", "ku", "mi"]
    text = lambda: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(80))
    docs = [(i, text()) for i in range(300)]
    shuffled = [(1000 + i, "".join(rng.sample(t, len(t)))) for i, t in docs if zlib.crc32(str(1000 + i).encode()) % 7 == 2]
    rows = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs + shuffled, "doc_id long, text string")).collect()}
    assert shuffled and all(rows[i].score < rows[i - 1000].score for i, _ in shuffled)


def test_no_rows_and_no_training_rows(spark):
    docs = spark.createDataFrame([(i, "ab") for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2], "doc_id long, text string")
    rows = score_texts(docs).collect()
    assert rows and all(r.train_tokens == 0 and isclose(r.score, 24 * log10(.5), rel_tol=1e-5) for r in rows)
    assert score_texts(docs.limit(0)).count() == 0
