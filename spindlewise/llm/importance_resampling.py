"""Drawing documents so that they resemble a target set, by hashed word n-grams.

Each n-gram's bucket is its CRC-32.  CRCs of all n-grams of a tile of text are found at once:
every byte adds a value that depends only on itself and on its distance from the end, so the
CRC of a span is the exclusive or of table entries and of a constant for its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.plain_words import tiles
from spindlewise.operators.ranking import global_rank
from spindlewise.session import shared_dir
from spindlewise.sources.tables import read_table

MAX_WORDS = 2       # words of the longest n-gram
BUCKETS = 10_000
SHARE = 25          # percent of the documents that are drawn
LEAST_WORDS = 20    # shorter documents are never drawn
SEED = 7
REACH = 64          # distances from the end of a span that the table covers
TILE_WORDS = 100_000

STATE = "struct<n_words: bigint, n_features: bigint, weight: bigint>"


@lru_cache(maxsize=1)
def contributions() -> np.ndarray:
    """What each byte adds to a CRC, at `distance * 256 + byte`."""
    table = []
    for distance in range(REACH):
        zeros = zlib.crc32(bytes(distance + 1))
        table += [zlib.crc32(bytes([byte]) + bytes(distance)) ^ zeros for byte in range(256)]
    return np.array(table, np.uint32)


@lru_cache(maxsize=64)
def shifts(level: int) -> np.ndarray:
    """What each byte of a sum becomes when 2 ** level blocks of REACH bytes follow."""
    if level:
        return shifted(shifts(level - 1), level - 1)
    zeros = zlib.crc32(bytes(REACH))
    return np.array([[zlib.crc32(bytes(REACH), byte << 8 * place) ^ zeros for byte in range(256)]
                     for place in range(4)], np.uint32)


def shifted(sums: np.ndarray, level: int) -> np.ndarray:
    table = shifts(level)
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


@lru_cache(maxsize=4096)
def length_constant(length: int) -> int:
    return zlib.crc32(bytes(length))


def span_sums(data: np.ndarray, starts: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The exclusive or of what the bytes of each span add; `distance` is that to the end.

    Spans beyond REACH are summed in blocks, and each block's sum is shifted to its place.
    """
    values = contributions()[(distance % REACH) << 8 | data]
    edges = np.flatnonzero(distance % REACH == REACH - 1)
    edges = np.union1d(starts, edges) if len(edges) else starts
    sums = np.bitwise_xor.reduceat(values, edges)
    blocks = distance[edges] // REACH
    for level in range(int(blocks.max()).bit_length()):
        far = np.flatnonzero(blocks >> level & 1)
        sums[far] = shifted(sums[far], level)
    return np.bitwise_xor.reduceat(sums, np.searchsorted(edges, starts))


def checksums(words: list[bytes], max_words: int) -> Iterator[np.ndarray]:
    """CRC-32 of every run of 1, then 2, ... `max_words` words joined by spaces, by first word."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    rest = None
    for size in range(1, min(max_words, len(words)) + 1):
        count = len(words) - size + 1
        last = ends[size - 1:]
        part = ends[count - 1] + 1
        distance = np.repeat(last - 1, sizes[:count]) - np.arange(part)
        if rest is None:  # the space behind a word belongs to longer runs only
            distance[ends] = 0
            sums = span_sums(data, starts, distance) ^ contributions()[ord(" ")]
        else:
            sums = span_sums(data[:part], starts[:count], distance) ^ rest[1:]
        rest = sums
        lengths, place = np.unique(last - starts[:count], return_inverse=True)
        yield sums ^ np.array([length_constant(int(n)) for n in lengths], np.uint32)[place]


def features(texts: list[bytes | None], max_words: int,
             buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The length in words, the owner and the bucket of every n-gram, by length and tile."""
    for owners, parts in tiles(texts, TILE_WORDS, max_words - 1):
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        part = np.repeat(np.arange(len(parts)), sizes)
        # words that a part repeats from the next one begin no n-gram here
        begins = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < TILE_WORDS
        text = np.array(owners)[part]
        for size, sums in enumerate(checksums([word for own in parts for word in own], max_words), 1):
            whole = begins[:len(sums)] & (part[:len(sums)] == part[size - 1:])
            yield size, text[:len(sums)][whole], sums[whole] % buckets


def bucket_counts(docs: DataFrame, text_col: str, max_words: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in features(batch.column(0).to_pylist(), max_words, buckets):
                total += np.bincount(found, minlength=buckets)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, floored."""
    all_docs, all_target = int(docs.sum()) + len(docs), int(target.sum()) + len(docs)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_docs / ((s + 1.0) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def weigher(gains: np.ndarray, max_words: int) -> Callable[[Column], Column]:
    @F.arrow_udf(STATE)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n_words, count, total = (np.zeros(len(batch), np.int64) for _ in range(3))
            for size, text, bucket in features(batch.to_pylist(), max_words, len(gains)):
                found = np.bincount(text, minlength=len(batch))
                count += found
                if size == 1:
                    n_words += found
                total += np.bincount(text, gains[bucket], len(batch)).astype(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(n_words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                ["n_words", "n_features", "weight"])
    return weigh


def importance_ranks(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS,
                     share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to the target, and draw `share` percent at random.

    A document's weight is the mean gain of its n-grams' buckets.  Its score adds Gumbel noise
    that follows from its id and the seed, so the highest scores are a draw without
    replacement by weight.  Of the documents with `least_words` words or more, `share` percent
    are drawn.

    Returns one row per input row: doc_id, n_features, weight, score and rank (1, 2, 3 ... by
    falling score, then by id; NULL if not drawn).  NULL and empty texts have no n-grams and
    weight 0.  A row without an id is drawn as if its id were an empty text, after rows with
    the same score.  Repeated rows are drawn one by one.  Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, max_words, buckets),
                         bucket_counts(target, target_text_col, max_words, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 2.0 ** 32)))
    weighed = docs.select(F.col(id_col).alias("doc_id"),
                          weigher(gains, max_words)(F.col(text_col).cast("binary")).alias("found")) \
        .select("doc_id", "found.*").withColumn("score", F.col("weight") + noise) \
        .withColumn("fit", F.col("n_words") >= least_words).checkpoint()
    drawn = weighed.where("fit").count() * share // 100
    ranked = global_rank(weighed, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` whose ids are drawn, with all their columns."""
    drawn = importance_ranks(docs, target, id_col, **options).where("rank IS NOT NULL") \
        .select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs[id_col].eqNullSafe(F.col("_drawn")), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark."""
    return importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
