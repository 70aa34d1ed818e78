"""Removal of benchmark passages from training text by word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindlewise.session import shared_dir
from spindlewise.sources.tables import read_table

WINDOW_WORDS = 10
PIECE_BYTES = 1 << 20   # text that is scanned at a time
BLOCK_BYTES = 8 << 20   # benchmark text whose windows are broadcast at a time
FILTER_BITS = 20

STATE = "struct<n_words: bigint, runs: array<struct<first: int, end: int>>, items: array<string>>"

_rng = np.random.default_rng(7)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

# Words are runs of digits, a-z and non-ASCII characters once A-Z are lower-cased.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class Words:
    """The words of several texts: where they start and end in `data`, and whose they are."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words within one text."""
        count = len(self.starts) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * WORD_BASE + self.hashes[i:i + count]
        first = np.flatnonzero(self.text[:count] == self.text[size - 1:])
        total = total[first]
        return first, (total ^ total >> np.uint64(32)) * BASE

    def joined(self, first: int, size: int) -> bytes:
        """The normalised text of a run of words."""
        return b" ".join(self.data[self.starts[i]:self.ends[i]] for i in range(first, first + size))


def words_of(texts: list[bytes]) -> Words:
    data = b"\n".join([*texts, b""]).translate(LOWER)
    values = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], IN_WORD[values], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(values), BASE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[values] * powers)))
    back = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(len(values), INVERSE))))
    breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return Words(data, starts, ends, np.searchsorted(breaks, starts, side="right"),
                 (sums[ends] - sums[starts]) * back[starts])


class WindowIndex:
    """The windows of benchmark items, by hash, with the words to confirm a match."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.ids = [item for item, _ in items]
        self.words = words_of([text for _, text in items])
        counts = np.bincount(self.words.text, minlength=len(items))
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in sorted({min(size, int(n)) for n in counts if n}):
            first, hashes = self.words.windows(length)
            # a shorter window is a whole item
            own = slice(None) if length == size else counts[self.words.text[first]] == length
            first, hashes = first[own], hashes[own]
            order = np.argsort(hashes, kind="stable")
            possible = np.zeros(1 << FILTER_BITS, bool)
            possible[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.sizes[length] = hashes[order], first[order], possible

    def matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """First word, word count and item of every occurrence of a window."""
        for size, (known, own_first, possible) in self.sizes.items():
            first, hashes = words.windows(size)
            maybe = np.flatnonzero(possible[hashes >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(known, hashes[maybe], "left")
            high = np.searchsorted(known, hashes[maybe], "right")
            for at in np.flatnonzero(high > low):
                start = int(first[maybe[at]])
                text = words.joined(start, size)
                for own in own_first[low[at]:high[at]].tolist():
                    if self.words.joined(own, size) == text:
                        yield start, size, int(self.words.text[own])

    def scan(self, texts: list[bytes], found: list[dict | None]) -> list[dict]:
        """The state of each text, with this index's matches added to those already found."""
        words = words_of(texts)
        counts = np.bincount(words.text, minlength=len(texts))
        firsts = np.cumsum(counts) - counts
        states = [{"n_words": int(n), "runs": old["runs"] if old else [], "items": old["items"] if old else []}
                  for n, old in zip(counts, found)]
        runs: dict[int, set[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for start, size, item in self.matches(words):
            text = int(words.text[start])
            runs.setdefault(text, set()).add((start - int(firsts[text]), size))
            items.setdefault(text, set()).add(self.ids[item])
        for text, own in runs.items():
            state = states[text]
            own |= {(run["first"], run["end"] - run["first"]) for run in state["runs"]}
            joined: list[dict] = []
            for first, size in sorted(own):
                if joined and first <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], first + size)
                else:
                    joined.append({"first": first, "end": first + size})
            state["runs"] = joined
            state["items"] = sorted({*state["items"], *(items[text] - {None})})
        return states


def pieces(sizes: list[int], limit: int) -> Iterator[slice]:
    """Slices of consecutive entries that add up to about `limit`."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= limit or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0


def scanner(index: WindowIndex) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(STATE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            texts = [text or b"" for text in texts.to_pylist()]
            found, states = found.to_pylist(), []
            for part in pieces(list(map(len, texts)), PIECE_BYTES):
                states += index.scan(texts[part], found[part])
            run = pa.struct([("first", pa.int32()), ("end", pa.int32())])
            yield pa.array(states, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)),
                                              ("items", pa.list_(pa.string()))]))
    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        found_col: str = "found", item_col: str = "item_id", item_text_col: str = "text",
                        window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each text that lie in a window of a benchmark item.

    A window is `window_words` consecutive words of an item, or a shorter item as a whole.
    The windows are broadcast in blocks of about `block_bytes` of benchmark text; a larger
    benchmark takes one pass over the documents for each block.

    Adds `found_col` to `docs`, replacing a column of that name: n_words, runs (first and end
    word of each marked stretch) and items (sorted ids).  NULL texts have no words.
    An item without an id marks words but is not listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    if blocks > 1:
        shared_dir(docs.sparkSession)
    docs = docs.withColumn(found_col, F.lit(None).cast(STATE))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = WindowIndex([(r.item, bytes(r.text or b"")) for r in own.collect()], window_words)
        docs = docs.withColumn(found_col, scanner(index)(F.col(text_col).cast("binary"), F.col(found_col)))
        if blocks > 1:  # so that a worker holds one block at a time
            docs = docs.checkpoint()
    return docs


@F.arrow_udf(T.StringType())
def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the marked words and what stands between them."""
    cut = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        if own:
            data, kept, words = text.encode(), [], words_of([text.encode()])
            edges = [0, *(int(at) for run in own for at in (words.starts[run["first"]], words.ends[run["end"] - 1])), len(data)]
            kept = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            text = b"".join(kept).decode()
        cut.append(text)
    return pa.array(cut, pa.string())


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                          whole_documents: bool = True, **options) -> DataFrame:
    """Drop the documents that hold benchmark text, or only the marked stretches of them.

    All columns are kept.  NULL and empty texts hold no benchmark text and stay, and rows that
    repeat are judged one by one.
    """
    found = "_found"
    while found in docs.columns:
        found += "_"
    marked = find_benchmark_text(docs, benchmark, text_col, found, **options)
    if whole_documents:
        return marked.where(F.size(f"{found}.runs") == 0).drop(found)
    return marked.withColumn(text_col, without_runs(F.col(text_col), F.col(f"{found}.runs"))).drop(found)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per input row: doc_id, n_words, n_hit (words in any matching window),
    n_items, items_sha256 (of the sorted item ids joined by commas) and contaminated.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(options.pop("text_col", "text")).alias("text"))
    found = find_benchmark_text(texts, benchmark, **options).drop("text")
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["first"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark table."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
