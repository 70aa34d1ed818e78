"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.components import connected_components
from spindlewise.session import shared_dir
from spindlewise.sources.tables import read_table

BITS = 64
SHINGLE_WORDS, MAX_BITS = 3, 2
FINE_BLOCKS = 16  # a bucket of the last comparison leaves MAX_BITS blocks of 4 bits open


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if more than
    half of the shingles' XXH64 hashes have it.  Fewer words make one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    counts = sum(np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS)
                 .sum(axis=0, dtype=np.int64) for part in np.split(hashes, range(65536, len(hashes), 65536)))
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(shingle_words: int) -> Callable[[Column], Column]:
    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(text.as_buffer().to_pybytes() if text.is_valid else b"",
                                    shingle_words) for text in texts], pa.int64())
    return prints


def block_masks(blocks: int, open_blocks: int) -> list[int]:
    """Every choice of `open_blocks` equal blocks to leave out, as signed bit masks."""
    parts = np.array_split(np.arange(BITS), blocks)
    masks = []
    for left_out in combinations(range(blocks), open_blocks):
        bits = np.zeros(BITS, np.uint8)
        for i in set(range(blocks)) - set(left_out):
            bits[parts[i]] = 1
        masks.append(int(np.packbits(bits).view(">i8")[0]))
    return masks


def by_block(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row for each fingerprint and mask, with the bits that the mask keeps."""
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))
    return prints.select("fingerprint", F.posexplode(keys).alias("mask", "key"))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most `max_bits` bits.

    Two such fingerprints agree on all but `max_bits` of any blocks that the bits are
    cut into.  A first join on few large blocks drops the fingerprints that share none,
    which are nearly all.  The rest meet on small blocks: there a bucket leaves so few
    bits open that it cannot hold more than 2 ** (4 * max_bits) fingerprints, however
    many near copies there are.  Every pair that meets is then compared in full.
    """
    coarse = by_block(prints, block_masks(max_bits + 3, max_bits))
    shared = coarse.groupBy("mask", "key") \
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")) \
        .where("low < high").select("mask", "key")
    near = coarse.join(shared, ["mask", "key"], "left_semi").select("fingerprint").distinct()
    fine = by_block(near, block_masks(FINE_BLOCKS, max_bits)).checkpoint()
    other = fine.withColumnRenamed("fingerprint", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return fine.withColumnRenamed("fingerprint", "a").join(other, ["mask", "key"]) \
        .where((F.col("a") > F.col("b")) & (differing <= max_bits)).select("a", "b").distinct()


def grouped_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with its lowest doc_id (first_id) and the component it belongs to."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups, distinct.fingerprint == groups.node, "left") \
        .withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group.  Texts without words, NULL ones
    included, have the fingerprint zero and are linked like any other.  Rows without an
    id join their group but never name it.  Other columns of `docs` are not read.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(shingle_words)(
        F.col(text_col).cast("binary")).alias("fingerprint")).checkpoint()
    named = grouped_fingerprints(prints, max_bits)
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group, all columns kept: the one with the smallest id.

    Rows are told apart by id and text.  A group without any id keeps one row too, and of
    rows that repeat both id and text one stays.
    """
    shared_dir(docs.sparkSession)
    content = F.col(text_col).cast("binary")
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                   F.coalesce(F.sha2(content, 256), F.lit("")).alias("digest"))
    prints = docs.select(key.alias("doc_id"), fingerprint(shingle_words)(content).alias("fingerprint")).checkpoint()
    first = grouped_fingerprints(prints, max_bits).groupBy("component").agg(F.min("first_id").alias("key"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(first, "key", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
