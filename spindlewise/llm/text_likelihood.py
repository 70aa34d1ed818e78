"""How likely texts are under a byte model and a word model learnt from the corpus.

The byte model is context-tree weighting.  Each byte is eight binary choices; every context
of zero to DEPTH preceding bytes estimates each choice from its own counts, and the
contexts are mixed by how well each would have told the whole training text.

Counts and answers travel between text chunks and shards.  A chunk sends each distinct byte
string and word once, with its count, and gets back its probability or total.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.tables import read_table

DEPTH = 5                # preceding bytes of the longest context, 6 at most
SPLIT = 2                # preceding bytes by which contexts are dealt into shards
FOLDS, HELD_OUT = 7, 2   # documents of this fold are never learnt from
CHUNK_BYTES = 16 << 20   # text of one chunk
CHUNKS_PER_SHARD = 4
PIECE_BYTES = 1 << 20    # text that is sorted at a time
SMALL = 1 << 16          # counts below this are looked up
EDGE = b"\xff"           # stands before and after a text; UTF-8 never has it

COUNTS = "chunk long, shard long, keys binary, counts binary"
NODES = "node long, count double, ones double, deeper double"
ANSWERS = "chunk long, shard long, keys binary, answers binary, tokens long, words long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, score double")


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and text end: its context, nearest byte first, then itself; and its text."""
    data = b"".join(EDGE * DEPTH + text + EDGE for text in texts)
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + DEPTH + 1
    strings = np.zeros(len(values) - DEPTH, np.uint64)
    for back in [*range(1, DEPTH + 1), 0]:
        strings = strings << np.uint64(8) | values[DEPTH - back:len(values) - back]
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[:-DEPTH] == text[DEPTH:]
    return strings[inside], text[DEPTH:][inside]


def pieces(texts: list[bytes]) -> list[list[int]]:
    """Places of consecutive texts that hold about PIECE_BYTES together."""
    parts, size = [[]], 0
    for i, text in enumerate(texts):
        if size >= PIECE_BYTES:
            parts.append([])
            size = 0
        parts[-1].append(i)
        size += len(text)
    return parts


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of their counts."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(inverse, weights=counts, minlength=len(distinct))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, and an empty word for the end of the text."""
    return [*text.lower().split(), b""]


@lru_cache(maxsize=2)
def small_gammas(shift: float) -> np.ndarray:
    return np.array([lgamma(count + shift) for count in range(SMALL)]) - lgamma(shift)


def log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    """The log of the product of shift, shift + 1, ... with as many factors as each count says."""
    values = small_gammas(shift)[np.minimum(counts, SMALL - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= SMALL)
    values[large] = [lgamma(count + shift) - lgamma(shift) for count in counts[large].tolist()]
    return values


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of all choices at a node by the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - log_gamma(zeros + ones, 1.0)


def weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of a node under its own and the deeper contexts, and its own share."""
    own = estimate(zeros, ones)
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Subtrees:
    """All contexts of at least SPLIT bytes under some shard's nearest bytes."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.strings = strings
        # by depth and bit: for each string its node, and each node's counts and share
        self.levels: dict[tuple[int, int], tuple] = {}
        self.top: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        byte = strings & np.uint64(255)
        for bit in range(8):
            one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            # the strings are in order, and so are the nodes of their longest contexts
            node = strings >> np.uint64(8) << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
            starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            nodes, place = node[starts], np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
            count, ones = np.add.reduceat(counts, starts), np.add.reduceat(counts * one, starts)
            both, share = estimate(count - ones, ones), np.ones(len(nodes))
            self.levels[DEPTH, bit] = place, count, ones, share, one
            for depth in range(DEPTH - 1, SPLIT - 1, -1):
                nodes, below = np.unique(self.shorter(nodes), return_inverse=True)
                count, ones, deeper = (np.bincount(below, weights=v, minlength=len(nodes)) for v in (count, ones, both))
                both, share = weigh(count - ones, ones, deeper)
                place = below[place]
                self.levels[depth, bit] = place, count, ones, share, one
            self.top.append((self.shorter(nodes), count, ones, both))

    @staticmethod
    def shorter(nodes: np.ndarray) -> np.ndarray:
        """The same choice one context byte less deep."""
        return nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255)

    def above(self) -> tuple[np.ndarray, ...]:
        """Counts and deeper log-probability that the contexts just above SPLIT get from here."""
        nodes, count, ones, deeper = map(np.concatenate, zip(*self.top))
        distinct, inverse = np.unique(nodes, return_inverse=True)
        return distinct, *(np.bincount(inverse, weights=v) for v in (count, ones, deeper))

    def log10(self, above: dict[int, tuple[np.ndarray, ...]]) -> np.ndarray:
        """The log10 probability of each string's last byte in its context."""
        total = np.zeros(len(self.strings))
        byte = self.strings & np.uint64(255)
        for bit in range(8):
            chance = np.full(len(total), np.nan)
            for depth in range(DEPTH, -1, -1):
                if depth >= SPLIT:
                    place, count, ones, share, one = self.levels[depth, bit]
                else:
                    nodes, count, ones, share = above[depth]
                    context = self.strings >> np.uint64(8 * (DEPTH - depth + 1))
                    place = np.searchsorted(nodes, context << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit))
                count, ones, share = count[place], ones[place], share[place]
                own = (np.where(one, ones, count - ones) + 0.5) / (count + 1)
                # a context that was never seen leaves the choice to the shorter ones
                mixed = np.where(np.isnan(chance), own, share * own + (1 - share) * chance)
                chance = np.where((count > 0) | (depth == 0), mixed, np.nan)
            total += np.log10(chance)
        return total


def upper_contexts(nodes: np.ndarray, count: np.ndarray, ones: np.ndarray,
                   deeper: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """Nodes, counts and shares of the contexts above SPLIT, by depth."""
    levels = {}
    for depth in range(SPLIT - 1, -1, -1):
        both, share = weigh(count - ones, ones, deeper)
        levels[depth] = nodes, count, ones, share
        nodes, inverse = np.unique(Subtrees.shorter(nodes), return_inverse=True)
        count, ones, deeper = (np.bincount(inverse, weights=v) for v in (count, ones, both))
    return levels


def shard_of_context(strings: np.ndarray, shards: int) -> np.ndarray:
    near = strings >> np.uint64(8 * (DEPTH + 1 - SPLIT))
    return (near * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % shards


def shard_of_word(word: bytes, shards: int) -> int:
    return -1 - int.from_bytes(word[:8] + word[-3:]) % 1_000_003 % shards


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct strings of a shard, their counts, and the strings of each chunk."""
    own = [np.frombuffer(keys, np.uint64) for keys in table["keys"].to_pylist()]
    counts = [np.frombuffer(counts, np.uint32) for counts in table["counts"].to_pylist()]
    return *totals(np.concatenate(own), np.concatenate(counts)), own


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score whole texts by models of all texts outside the held-out fold.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that training has), train_tokens, base_score (log10 probability under add-one
    word frequencies) and score (log10 probability of the bytes and their end under the
    context tree).  A NULL text counts as empty.  A row without an id is put in a fold
    as if its id were an empty text.  Without any training text the byte model is uniform.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    chunks = 1 + int(size) // chunk_bytes
    shards = 1 + chunks // CHUNKS_PER_SHARD
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(chunks)).alias("chunk"))

    def count(table: pa.Table) -> pa.Table:
        own, unseen = table["text"].to_pylist(), np.array(table["held_out"].to_pylist(), bool)
        chunk, rows, found = table["chunk"][0].as_py(), [], []
        words: Counter = Counter()
        for text, skip in zip(own, unseen):
            if skip:
                words.update(dict.fromkeys(words_of(text), 0))
            else:
                words.update(words_of(text))
        for part in pieces(own):
            strings, text = contexts([own[i] for i in part])
            learnt = ~unseen[part][text]
            packed = np.sort(strings << np.uint64(1) | learnt)
            starts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
            number = np.diff(np.append(starts, len(packed)))
            found.append((packed[starts] >> np.uint64(1), number * (packed[starts] & np.uint64(1)).astype(np.int64)))
        strings, counts = totals(*map(np.concatenate, zip(*found)))
        shard = shard_of_context(strings, shards)
        order = np.argsort(shard, kind="stable")
        present, starts = np.unique(shard[order], return_index=True)
        for number, at in zip(present.tolist(), np.split(order, starts[1:])):
            rows.append((chunk, number, strings[at].tobytes(), counts[at].astype(np.uint32).tobytes()))
        dealt: dict[int, list[bytes]] = {}
        for word in words:
            dealt.setdefault(shard_of_word(word, shards), []).append(word)
        for number, part in dealt.items():
            rows.append((chunk, number, b"\n".join(part), np.array([words[w] for w in part], np.uint32).tobytes()))
        return to_table(rows, COUNTS)

    def sum_nodes(table: pa.Table) -> pa.Table:
        if table["shard"][0].as_py() < 0:  # words; they are left out here so that both uses share one shuffle
            return to_table([], NODES)
        strings, counts, _ = gathered(table)
        nodes, *sums = Subtrees(strings, counts).above()
        return pa.table([pa.array(nodes.astype(np.int64)), *map(pa.array, sums)], names=["node", "count", "ones", "deeper"])

    def answer(table: pa.Table, top: pa.Table) -> pa.Table:
        if not len(table):
            return to_table([], ANSWERS)
        chunk, shard = table["chunk"].to_pylist(), table["shard"][0].as_py()
        if shard >= 0:
            strings, counts, own = gathered(table)
            nodes = top["nodes"].combine_chunks().flatten()
            columns = [nodes.field(name).to_numpy() for name in ("node", "count", "ones", "deeper")]
            above = upper_contexts(columns[0].astype(np.uint64), *columns[1:])
            logs = Subtrees(strings, counts).log10(above)
            return to_table([(c, shard, keys.tobytes(), logs[np.searchsorted(strings, keys)].astype(np.float32).tobytes(), 0, 0)
                             for c, keys in zip(chunk, own)], ANSWERS)
        own, numbers = [keys.split(b"\n") for keys in table["keys"].to_pylist()], table["counts"].to_pylist()
        total: Counter = Counter()
        for words, counts in zip(own, numbers):
            for word, n in zip(words, np.frombuffer(counts, np.uint32).tolist()):
                total[word] += n
        seen = [n for n in total.values() if n]
        return to_table([(c, shard, b"\n".join(words), np.array([total[w] for w in words], np.int64).tobytes(),
                          0 if i else sum(seen), 0 if i else len(seen)) for i, (c, words) in enumerate(zip(chunk, own))], ANSWERS)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, strings, logs = table["text"].to_pylist(), [], []
        words: dict[bytes, float] = {}
        for shard, keys, values in zip(*(answers[c].to_pylist() for c in ("shard", "keys", "answers"))):
            if shard >= 0:
                strings.append(np.frombuffer(keys, np.uint64))
                logs.append(np.frombuffer(values, np.float32))
            else:
                words.update(zip(keys.split(b"\n"), np.log10(np.frombuffer(values, np.int64) + 1.0).tolist()))
        strings, logs = np.concatenate(strings), np.concatenate(logs).astype(np.float64)
        order = np.argsort(strings)
        strings, logs, scores = strings[order], logs[order], np.zeros(len(own))
        for part in pieces(own):
            found, text = contexts([own[i] for i in part])
            order = np.argsort(found)
            found, text = found[order], text[order]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            each = np.repeat(logs[np.searchsorted(strings, found[starts])], np.diff(np.append(starts, len(found))))
            scores[part] = np.bincount(text, weights=each, minlength=len(part))
        counted = []
        for text in own:
            tokens = words_of(text)
            values = np.fromiter(map(words.__getitem__, tokens), np.float64, len(tokens))
            counted.append((len(tokens), int(np.count_nonzero(values)), float(values.sum())))
        n_tokens, n_known, word_logs = map(pa.array, zip(*counted))
        return pa.table([table["doc_id"], table["held_out"], n_tokens, n_known, word_logs, pa.array(scores)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "word_logs", "score"])

    dealt = texts.groupBy("chunk")
    counts = dealt.applyInArrow(count, COUNTS)
    sums = counts.groupBy("shard").applyInArrow(sum_nodes, NODES) \
        .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("count", "ones", "deeper")))
    # there are at most 256 ** (SPLIT - 1) contexts of 255 nodes; every shard gets them all
    top = sums.agg(F.sort_array(F.collect_list(F.struct("node", "count", "ones", "deeper"))).alias("nodes")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    # dealt out once, for the totals and for the scores
    answers = counts.groupBy("shard").cogroup(top.groupBy("shard")).applyInArrow(answer, ANSWERS).repartition("chunk")
    scores = dealt.cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
    training = answers.agg(F.struct(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.log10(F.sum(F.col("tokens") + F.col("words")) + 1.0).alias("smoothed")).alias("n")).scalar()
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", training["tokens"].alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * training["smoothed"]).alias("base_score"), "score")


def to_table(rows: list[tuple], ddl: str) -> pa.Table:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])
    return pa.table([pa.array(column, field.type) for column, field in
                     zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document under models of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"))
