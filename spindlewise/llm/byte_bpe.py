"""Byte-level BPE encoding and decoding with a rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.tables import read_table

# The split pattern of the rank files, which `split_starts` follows:
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LETTER, NUMBER, SYMBOL, WHITE, SPACE, END = range(6)

PIECE_CHARS = 1 << 20       # characters that are split at a time
LEARNED_CHARS = 1 << 23     # characters whose new pre-tokens are merged together
MERGED_BYTES = 1 << 20      # bytes of pre-tokens that share one queue
REMEMBERED_WORDS = 150_000  # distinct pre-tokens that a worker keeps for later texts


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library sees it.

    Libraries know different versions of Unicode.  An encoding whose pattern matches only one
    class, and whose tokens are single bytes, gives back just the characters of that class.
    """
    classes = np.full(0x110000, SYMBOL, np.uint8)
    planes = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        members = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
                        .encode_ordinary(planes)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")] = SPACE
    return classes


def split_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each code point; texts are parted by END classes."""
    before = np.concatenate(([END], classes[:-1])).astype(np.uint8)
    after = np.concatenate((classes[1:], [END])).astype(np.uint8)
    white = (classes == WHITE) | (classes == SPACE)
    white_before = (before == WHITE) | (before == SPACE)
    # a run of white space leaves its last character to the word that follows it
    starts = np.where(white, ~white_before | (after <= SYMBOL),
                      (before != classes) & (before != SPACE))
    starts |= classes == END
    for at in np.flatnonzero((points == ord("'")) & starts & (after == LETTER)):
        ending = bytes(points[at + 1:at + 3].astype(np.uint8)) if points[at + 1:at + 3].max() < 128 \
            else bytes([min(points[at + 1], 127)])
        size = 2 if ending[:1] in (b"s", b"t", b"m", b"d") else 3 if ending in (b"re", b"ve", b"ll") else 0
        if size:
            starts[at + 1] = False
            if at + size < len(starts):
                starts[at + size] = True
    return starts


class RankQueue:
    """Linked-list positions waiting to be merged, in one bucket per merge rank.

    A bitmap marks the ranks whose bucket holds any, and each further level marks the
    words in use of the level below, so that the lowest set bit of one word per level
    leads to the next rank.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = (ranks + 63) // 64
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """File each position under its rank; a negative rank stands for no merge."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[edges[:-1]].tolist() if len(ranks) else [], edges, edges[1:]):
            if rank < 0:
                continue
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions from left to right."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        bucket, at = self.buckets.pop(rank), rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] ^= 1 << bit
            if level[at]:
                break
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Numbering(dict):
    """Numbers keys in the order of their first lookup."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def portions(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Consecutive texts that reach `chars` characters together."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


class ByteBpe:
    """A vocabulary of byte strings that are merged in the order of their ranks.

    All pre-tokens that a worker has not met yet are merged together: they lie in one
    linked list, and a rank's bucket is merged in one step wherever it occurs.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = np.full(max(ranks.values()) + 1, b"", dtype=object)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.numerals = np.array([b"%d" % i for i in range(len(self.pieces))], dtype=object)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((left << 32 | right, rank) for piece, rank in ranks.items()
                       for cut in range(1, len(piece))
                       if (left := ranks.get(piece[:cut])) is not None
                       and (right := ranks.get(piece[cut:])) is not None)
        self.pairs = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.joined = np.array([rank for _, rank in pairs] + [-1], np.int32)
        # tokens that can go on to merge at a lower rank than their own
        self.sinking = np.zeros(len(self.pieces), bool)
        parts = np.stack((self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF))
        self.sinking[parts[parts > self.joined[:-1]]] = True
        self.forget()

    def forget(self) -> None:
        self.known = Numbering()
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, -1 where the vocabulary lacks it."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n = int(sizes.sum())
        token = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], 0)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ends = np.cumsum(sizes)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = n  # position n stands for the end of any word
        before[ends - sizes] = n
        pair = np.full(n + 1, -1, np.int32)
        joint = np.flatnonzero(after[:n] < n).astype(np.int32)
        pair[joint] = self.rank_of(token[joint], token[joint + 1])
        queue = RankQueue(len(self.pieces))
        queue.push(pair[joint], joint)
        alive = np.ones(n, bool)
        while queue.buckets:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others are stale: one of their tokens has changed
            if len(at) > 1:
                if self.sinking[rank]:
                    ready = self.undisturbed(rank, at, token, after, before, word)
                    if not ready.all():
                        queue.push(np.full(len(at) - ready.sum(), rank), at[~ready])
                        at = at[ready]
                # of merges that overlap, the leftmost wins
                number = np.arange(len(at))
                alone = np.append(True, after[at[:-1]] != at[1:])
                at = at[(number - np.maximum.accumulate(np.where(alone, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            behind = after[gone]
            token[at], after[at], before[behind] = rank, behind, at
            alive[gone], pair[gone], pair[at] = False, -1, -1
            front = before[at]
            changed = np.concatenate((at[behind < n], front[front < n]))
            if len(changed):
                pair[changed] = self.rank_of(token[changed], token[after[changed]])
                queue.push(pair[changed], changed)
        return token[:n][alive], np.bincount(word[alive], minlength=len(words))

    def undisturbed(self, rank, at, token, after, before, word) -> np.ndarray:
        """Which merges of a rank come before any lower-ranked merge that another one opens.

        Within a word, these are the merges up to the first whose result can go on to
        merge at a lower rank.
        """
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        own = np.array([rank])
        if 0 <= self.rank_of(own, own)[0] < rank:
            return first
        merged, n = np.full(len(at), rank), len(word)
        behind, front = after[after[at]], before[at]
        right = np.where(behind < n, self.rank_of(merged, token[behind]), -1)
        left = np.where(front < n, self.rank_of(token[front], merged), -1)
        opens = ((right >= 0) & (right < rank)) | ((left >= 0) & (left < rank))
        opened = np.cumsum(opens) - opens
        return opened == np.maximum.accumulate(np.where(first, opened, 0))

    def learn(self) -> None:
        """Merge the pre-tokens that `known` has numbered but not yet encoded."""
        fresh = list(islice(self.known, len(self.first) - 1, None))
        ids, counts, start = [self.ids], [], 0
        while start < len(fresh):
            end, size = start, 0
            while end < len(fresh) and size < MERGED_BYTES:
                size += len(fresh[end])
                end += 1
            words = fresh[start:end]
            whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int64, len(words))
            count = np.ones(len(words), np.int64)
            rest = np.flatnonzero(whole < 0)
            merged, count[rest] = self.merge([words[i] for i in rest]) if len(rest) else ([], [])
            block = np.zeros(count.sum(), np.int32)
            in_rest = np.repeat(whole < 0, count)
            block[in_rest], block[~in_rest] = merged, whole[whole >= 0]
            ids.append(block)
            counts.append(count)
            start = end
        if fresh:
            self.ids = np.concatenate(ids)
            self.first = np.append(self.first, self.first[-1] + np.cumsum(np.concatenate(counts)))

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pre-tokens of the texts in a row, and how many each text has."""
        blob = "\n".join([*texts, ""])
        points = np.frombuffer(blob.encode("utf-32-le"), np.uint32)
        classes = character_classes()[points]
        parted = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        classes[parted] = END
        starts = np.flatnonzero(split_starts(points, classes))
        counts = np.diff(np.searchsorted(starts, parted), prepend=-1) - 1
        if len(points) == len(data := blob.encode()):
            offsets = starts
        else:
            width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            offsets = (np.cumsum(width) - width)[starts]
        cuts, known = offsets.tolist(), self.known
        numbers = np.array([known[data[start:end]] for start, end in zip(cuts, cuts[1:])]
                           + [0], np.int32)
        text_end = np.zeros(len(starts), bool)
        text_end[np.searchsorted(starts, parted)] = True
        return numbers[~text_end], counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        encoded = []
        for some in portions(texts, LEARNED_CHARS):
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
            split = [self.words(piece) for piece in portions(some, PIECE_CHARS)]
            self.learn()
            for numbers, counts in split:
                first = self.first[numbers]
                sizes = self.first[numbers + 1] - first
                ends = np.cumsum(sizes)
                ids = self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())]
                ends = np.append(0, ends)[np.append(0, np.cumsum(counts))]
                encoded += [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return encoded

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.pieces[ids])


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """The vocabulary of a rank file, read once per Python process."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return ByteBpe({base64.b64decode(piece): int(rank) for piece, rank in pairs})


def encoder(rank_path: str) -> Callable[[Column], Column]:
    """A column function from text to its token ids; NULL gives no ids."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(rank_path)
        for batch in batches:
            ids = bpe.encode([text or "" for text in batch.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)]))
    return encode


def decoder(rank_path: str) -> Callable[[Column], Column]:
    """A column function from token ids to the bytes they stand for; NULL gives none."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(rank_path)
        for batch in batches:
            rows = (batch.slice(i, 1).flatten().to_numpy() for i in range(len(batch)))
            yield pa.array([bpe.decode(ids) for ids in rows], pa.binary())
    return decode


def round_trip(rank_path: str) -> Callable[[Column], Column]:
    """A column function from text to the number of its ids, their digest, and the digest of
    the bytes that they decode to.  The ids stay in the worker that made them."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(rank_path)
        for batch in batches:
            counts, listed, decoded = [], [], []
            for some in portions([text or "" for text in batch.to_pylist()], LEARNED_CHARS):
                for ids in bpe.encode(some):
                    counts.append(len(ids))
                    listed.append(sha256(b",".join(bpe.numerals[ids])).hexdigest())
                    decoded.append(sha256(bpe.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])
    return describe


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                     rank_path: str | None = None) -> DataFrame:
    """`docs` with the token ids of each whole text in `ids_col`, which replaces a column of
    that name.  A NULL or empty text has an empty array.  Rows are encoded where they
    are read: nothing is shuffled."""
    return docs.withColumn(ids_col, encoder(rank_path or default_rank_path())(F.col(text_col)))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rank_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and describe both.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes, which equal the text's UTF-8).
    """
    found = round_trip(rank_path or default_rank_path())(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return token_digests(read_table(spark, data_dir, "documents"))
