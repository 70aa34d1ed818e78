"""The documents that best match each query text, by weighted term frequencies.

Scores are whole numbers.  Documents and queries meet as dense tiles over the queries'
vocabulary, multiplied as doubles; a tile has so few terms that every sum stays below 2 ** 53
and is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from spindlewise.llm.plain_words import plain_words
from spindlewise.sources.tables import read_table

TOP = 50
BLOCK_BYTES = 1 << 20   # query text whose vocabulary a task holds at a time
TILE_DOCS = 256
TILE_TERMS = 4096       # a sum of so many products is below 2 ** 48: weights are below 45,000, impacts below 1,000,000
TILE_WORDS = 200_000


class Queries:
    """A block of queries: their ids, vocabulary, and the vocabulary's terms in each of them."""

    def __init__(self, texts: list[tuple[object, bytes | None]]):
        own: dict[object, set[bytes]] = {}
        for name, text in texts:
            own.setdefault(name, set()).update(plain_words(text))
        self.names = [name for name, terms in own.items() if terms]
        self.column = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
        self.terms = [np.array([self.column[t] for t in own[name]], np.int64) for name in self.names]

    def cells(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words in each text, and where and how often the vocabulary occurs: row * terms + column."""
        width = len(self.column) + 1  # the last column takes all other words
        n_words, found = np.zeros(len(texts), np.int64), []
        for row, text in enumerate(texts):
            words = plain_words(text)
            n_words[row] = len(words)
            for start in range(0, len(words), TILE_WORDS):
                part = words[start:start + TILE_WORDS]
                found.append(row * width + np.fromiter(map(self.column.get, part, repeat(width - 1)), np.int64, len(part)))
        cells = np.bincount(np.concatenate(found or [np.zeros(0, np.int64)]), minlength=len(texts) * width)
        cells = cells.reshape(len(texts), width)[:, :-1].ravel()
        place = np.flatnonzero(cells)
        return n_words, place, cells[place]


def tiles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TILE_DOCS):
            yield batch.slice(start, TILE_DOCS)


def term_weights(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with words, the words of all documents, and each term's weight by rarity."""
    width = len(queries.column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 2, np.int64)
        for tile in tiles_of(batches):
            n_words, place, _ = queries.cells(tile.column("text").to_pylist())
            total[:width] += np.bincount(place % width, minlength=width)
            total[width:] += np.count_nonzero(n_words), n_words.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 2)), pa.array(total)], ["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").where("n > 0")
                .groupBy("term").agg(F.sum("n")).collect())
    n_docs, length = sums.get(width, 0), sums.get(width + 1, 0)
    return n_docs, length, np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sums.get(i, 0) + 1)))
                                     for i in range(width)], np.float64)


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores (documents by queries); those that tie with the last one stay in the race."""
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        query, doc = np.append(self.query, query), np.append(self.doc, docs[row])
        score = np.append(self.score, scores[row, query[len(self.query):]])
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.top]
        self.query, self.doc, self.score = query[rank < self.top], doc[kept], score[kept]
        last = rank == self.top - 1
        self.least[query[last]] = score[order][last]


def search_block(docs: DataFrame, queries: Queries, top: int, id_type: T.DataType) -> DataFrame:
    n_docs, length, weights = term_weights(docs, queries)
    width, names = len(queries.column), pa.array(queries.names, to_arrow_type(id_type))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((width, len(names)))
        for query, terms in enumerate(queries.terms):
            wanted[terms, query] = weights[terms]
        best = Best(len(names), top)
        for tile in tiles_of(batches):
            n_words, place, often = queries.cells(tile.column("text").to_pylist())
            slowing = 100 - 50 + 50 * n_words * n_docs // max(length, 1)
            impacts = np.zeros((len(tile), width))
            impacts.ravel()[place] = 1_000_000_000 * often // (1000 * often + 20 * slowing[place // width])
            scores = np.zeros((len(tile), len(names)), np.int64)
            for start in range(0, width, TILE_TERMS):
                terms = slice(start, start + TILE_TERMS)
                scores += (impacts[:, terms] @ wanted[terms]).astype(np.int64)
            best.add(tile.column("doc_id").to_numpy(), scores)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score)],
                                         ["item_id", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(
        search, f"item_id {id_type.simpleString()}, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rank all documents for each item and keep the `top` best with a score above 0.

    A document's score for an item sums, over the item's distinct terms, the term's rarity
    times its frequency in the document, which counts the less the longer the document is.
    Every task keeps the best of the documents that it reads, and these are merged by item.
    A task holds the vocabulary of about `block_bytes` of item text; more items take two
    passes over the documents for each block.

    Returns item_id, rank (1, 2, 3 ... without ties), doc_id and score; equal scores are ranked
    by doc_id.  Rows that share an item_id, a missing one included, are one item with the
    terms of all.  An item without terms has no results, nor has a NULL or empty document.
    Documents without an id count in the statistics but cannot be found.  Repeated rows of
    `docs` are found one by one.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    id_type = asked.schema["item"].dataType
    blocks = 1 + int(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        part = search_block(texts, Queries([(row.item, row.text and bytes(row.text)) for row in own]), top, id_type)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
