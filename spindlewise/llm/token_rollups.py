"""Token totals by source, language and tokenizer version, kept up to date by batches of changes."""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.byte_bpe import RANK_FILE, default_rank_path, encoder
from spindlewise.session import run_dir
from spindlewise.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
COUNTED = "struct<source: string, lang: string, tokenizer: string, n_tokens: bigint>"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it wants it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each committed batch, by the digest of its id.

    A marker's name says both, so it is complete as soon as it exists.  If two writers have
    committed the same batch at once, the first name counts.
    """
    files, commits = file_system(spark, f"{store}/commits")
    names = sorted((s.getPath().getName() for s in files.listStatus(commits)), reverse=True) if files.exists(commits) else []
    return dict(name.split(".") for name in names)


def inserted(counts: DataFrame) -> DataFrame:
    """New documents as changes; `counts` has source, lang, tokenizer and n_tokens."""
    return counts.select(F.lit(None).cast(COUNTED).alias("before"), F.struct(*KEYS, "n_tokens").cast(COUNTED).alias("after"))


def commit_batch(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals in `store`, once.

    Each change has the counts of a document `before` and `after` it: a new document has
    no before, a deleted one no after, and a revised one both.  What was counted before is
    subtracted and what counts now is added, so a batch is stored as one signed total for
    each key.  A NULL source or language is a key of its own; a NULL count adds no tokens.

    The batch counts from the moment that its marker exists.  A batch that has one is
    skipped (False is returned), and one that stopped halfway leaves files that nothing reads.
    """
    digest, name = sha256(batch_id.encode()).hexdigest(), uuid.uuid4().hex
    if digest in committed(spark, store):
        return False
    signed = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("counted")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("counted")))).alias("change")) \
        .where("change.counted IS NOT NULL").select("change.sign", "change.counted.*")
    signed.groupBy(KEYS).agg(
        F.sum("sign").cast("long").alias("n_docs"),
        F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens")) \
        .write.parquet(f"{store}/deltas/{name}")
    files, marker = file_system(spark, f"{store}/commits/{digest}.{name}")
    files.create(marker, False).close()
    return committed(spark, store)[digest] == name


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    Keys whose documents and tokens have all gone are left out.
    """
    folders = [f"{store}/deltas/{name}" for name in committed(spark, store).values()]
    if not folders:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(*folders).groupBy(KEYS) \
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0 OR n_tokens <> 0")


def count_tokens(docs: DataFrame, rank_path: str, tokenizer: str, text_col: str = "text", keep: list[str] = ()) -> DataFrame:
    """Source, language, tokenizer version and token count of each document, and the columns to keep."""
    return docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.lit(tokenizer).alias("tokenizer"),
                       F.size(encoder(rank_path)(F.col(text_col))).cast("long").alias("n_tokens"), *keep)


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents table, from estimates that are then revised.

    Every document is first counted by the size of its text, under the tokenizer `estimate`.
    Once its tokens are counted the estimate is revised; that of a document without any tokens is
    deleted, and the document is inserted anew.  The totals equal a direct count.
    """
    store = run_dir(spark, "token-totals")
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("source", "lang", "text", F.coalesce(F.octet_length("text") / 4, F.lit(0)).cast("long").alias("size"))
    counted = count_tokens(sized, default_rank_path(), os.path.splitext(RANK_FILE)[0], keep=["size"])
    counted.write.parquet(f"{store}/counted")
    counts = spark.read.parquet(f"{store}/counted")
    estimate = F.struct("source", "lang", F.lit("estimate").alias("tokenizer"), F.col("size").alias("n_tokens")).cast(COUNTED)
    final, nothing = F.struct(*KEYS, "n_tokens").cast(COUNTED), F.lit(None).cast(COUNTED)
    empty = counts.where("n_tokens = 0")
    revised = counts.where("n_tokens > 0").select(estimate.alias("before"), final.alias("after"))
    commit_batch(spark, store, "estimates", counts.select(nothing.alias("before"), estimate.alias("after")))
    commit_batch(spark, store, "revisions", revised)
    commit_batch(spark, store, "without tokens", empty.select(estimate.alias("before"), nothing.alias("after")).union(inserted(empty)))
    commit_batch(spark, store, "revisions", revised)  # a batch that is sent again changes nothing
    return totals(spark, store)
