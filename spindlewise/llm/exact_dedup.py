"""Exact deduplication of texts that stays even when one text fills much of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.session import shared_dir
from spindlewise.sources.tables import read_table


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = lambda text: text,
                     digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """Find the groups of documents whose normalised texts are identical.

    Copies are merged three times: within each scan task, then per salted digest, then
    across the salts.  A text that fills a third of the corpus so reaches the last step
    as at most `salts` rows.  Every merge groups by the whole content beside its digest.
    The documents are then looked up by digest alone, which is exact where a digest
    stands for one content; the contents of a colliding digest are looked up in full.

    Returns one row per input row: doc_id, keep_id (the largest id of the group),
    group_size, kept and text_sha256 (of the normalised text).  A NULL text counts as
    empty.  Rows without an id count in group_size and are kept only if no row of the
    group has an id.  Rows that repeat an id and its text all get the same answer.  Other
    columns of `docs` are not read.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    content = normalise(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("doc_id"), content.alias("content")) \
        .withColumn("digest", digest(F.col("content")))

    merged = rows \
        .groupBy("digest", "content", (F.spark_partition_id() % salts).alias("salt")) \
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # dealt by digest alone, so that both aggregations below need no further shuffle
    groups = merged.repartition("digest").groupBy("digest", "content") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .groupBy("digest") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
             F.count(F.lit(1)).alias("contents")) \
        .checkpoint()

    fields = ["doc_id", "keep_id", "group_size", "text_sha256"]
    found = rows.withColumn("text_sha256", sha256(F.col("content"))).drop("content") \
        .join(groups.where("contents = 1"), "digest").select(fields)
    colliding = groups.where("contents > 1").select("digest")
    if not colliding.isEmpty():
        mixed = rows.join(colliding, "digest", "left_semi")
        own = mixed.groupBy("digest", "content") \
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.unionByName(
            mixed.join(own, ["digest", "content"])
            .withColumn("text_sha256", sha256(F.col("content"))).select(fields))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = 16) -> DataFrame:
    """One row of `docs` for each distinct text, all columns kept.

    The row with the largest id stays, or any one if no row of the text has an id.  A NULL
    text counts as empty.  Whole rows are merged, within each scan task, per salt and then
    across the salts, so rows that repeat both id and text leave one as well.
    """
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    # a NULL id in a struct still has a place in the order, below all others
    rows = docs.select(sha256(content).alias("digest"), content.alias("content"),
                       (F.spark_partition_id() % salts).alias("salt"), F.struct(F.col(id_col)).alias("rank"),
                       F.struct(F.col(text_col).isNull().alias("no_text"), *others).alias("row"))
    for keys in (["digest", "content", "salt"], ["digest", "content"]):
        rows = rows.groupBy(keys).agg(F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank"))
    text = F.when(~F.col("row.no_text"), F.col("content").cast(docs.schema[text_col].dataType))
    return rows.select([(text if c == text_col else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
