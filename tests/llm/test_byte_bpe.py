"""BPE ids against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from spindlewise.llm.byte_bpe import (LETTER, NUMBER, RANK_FILE, ByteBpe, character_classes, decoder,
                                       encode_documents, load_ranks, token_digests)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", "s", "t", "'", "'re", "'ll", "'S", " ", "  ", "\n", "\t", "é", "1", "²", "!", "..", "the", "ing",
         "　", "\x1c", "\0", "😀", "'s", "LL", "<|endoftext|>", "́", "中文"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    bpe = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe, tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def texts():
    rng = random.Random(2)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(20_000)]
    long = ["ab" * 50_000, "e" * 10_001, " " * 3_000, "".join(rng.choices("abcdeéh", k=100_000)),
            "".join(rng.choices("!.-=", k=30_000)), "the " * 60_000]
    return mixed + long + [""]


def test_ids_equal_those_of_the_library(vocabulary):
    bpe, library = vocabulary
    for text, ids in zip(texts(), bpe.encode(texts())):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_character_classes_are_those_of_the_library():
    single = {bytes([b]): b for b in range(256)}
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c % 7 == 0 or c < 0x3000)]
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        assert [c for c in points if library.encode_ordinary(chr(c))] == [c for c in points if character_classes()[c] == kind]


def test_results_whose_merge_ranks_below_their_own():
    """Made-up vocabularies in random order, where a merge can open a lower-ranked one."""
    rng = random.Random(4)
    for _ in range(60):
        longer = {"".join(rng.choices("abc", k=rng.randrange(2, 6))).encode() for _ in range(40)}
        order = rng.sample(sorted(longer), len(longer))
        ranks = {piece: i for i, piece in enumerate([bytes([b]) for b in range(256)] + order)}
        library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        words = ["".join(rng.choices("abc", k=rng.randrange(1, 40))) for _ in range(60)]
        assert [i.tolist() for i in ByteBpe(ranks).encode(words)] == [library.encode_ordinary(w) for w in words]


def test_columns(spark, vocabulary):
    _, library = vocabulary
    values = ["It's  a\ntest", None, "", "é" * 20_000, "It's  a\ntest"]
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(values)], "doc_id int, text string, token_ids array<int>")
    encoded = encode_documents(docs)
    assert encoded.columns == docs.columns
    assert [r.token_ids for r in encoded.orderBy("doc_id").collect()] == [library.encode_ordinary(t or "") for t in values]
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    decoded = encoded.orderBy("doc_id").select(decoder(path)("token_ids").alias("bytes")).collect()
    assert [bytes(r.bytes).decode() for r in decoded] == [t or "" for t in values]
    for row in token_digests(docs).collect():
        ids = library.encode_ordinary(values[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((values[row.doc_id] or "").encode()).hexdigest()
    assert token_digests(docs.limit(0)).count() == 0
