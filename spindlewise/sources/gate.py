"""A gate before the raw log: every landed export file is judged, and loaded whole or held back whole.

One pass over the lines counts the fields that fail to type and takes a fingerprint of each
file's rows, so a file that was delivered twice is found without comparing files with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.export import (DEFAULT_AS_OF, INGEST_TAG_EXPORT_SQL, _state_dir, log_run, type_export)
from spindlewise.sources.tables import TAG_EXPORT_SCHEMA, TAG_LOG_COLUMNS, publish_version, read_table

MAX_SHARE = 0.05
REQUIRED = ["machine_no", "timestamp_utc", "timestamp_sgt"]
TEXT_COLUMNS = [f.name for f in TAG_EXPORT_SCHEMA if f.name != "source_file"]
# A row's SHA-256 is summed in four parts of 15 hex digits.
DIGEST_PARTS = range(1, 61, 15)


def judge_files(text: DataFrame, max_share: float = MAX_SHARE, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per export file: its rows, the share of NULLs per required column, and the verdict.

    A file is held back if more than `max_share` of its rows lack one of the required columns
    after typing, or if a file with a smaller name holds the same text rows, each as often.
    Sums of row digests tell that, whatever the order of the rows; NULL equals only NULL.
    """
    digest = F.sha2(F.to_json(F.struct(*TEXT_COLUMNS), {"ignoreNullFields": "false"}), 256)
    rows = type_export(text.withColumn("source_file", F.struct("source_file", digest.alias("digest"))), as_of, keep_file=True)
    part = [F.conv(F.substring("source_file.digest", at, 15), 16, 10).cast("decimal(20,0)") for at in DIGEST_PARTS]
    files = rows.groupBy("source_file.source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[(F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(f"null_{c}") for c in REQUIRED],
        F.struct(F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(f"s{i}") for i, p in enumerate(part)]).alias("content"))
    first = files.groupBy("content").agg(F.min("source_file").alias("first_file"))
    reasons = F.concat_ws("; ", *[F.when(F.col(f"null_{c}") > max_share, F.lit(f"{c} missing too often")) for c in REQUIRED],
                          F.when(F.col("source_file") > F.col("first_file"), F.concat(F.lit("copy of "), "first_file")))
    return files.join(first, "content").withColumn("reason", F.nullif(reasons, F.lit(""))).select(
        "source_file", "n_rows", *[f"null_{c}" for c in REQUIRED], F.col("reason").isNull().alias("accepted"), "reason")


def load_accepted(text: DataFrame, root: str, max_share: float = MAX_SHARE, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Publish the tables `files` (the verdicts), `held` and `accepted` (typed rows) below `root`.

    Returns the folder of each table's new version.  The accepted rows are published last.
    """
    spark = text.sparkSession
    folders = {"files": publish_version(judge_files(text, max_share, as_of), f"{root}/files", name="files")}
    verdicts = spark.read.parquet(folders["files"])
    typed = type_export(text, as_of, keep_file=True)
    for name, wanted in (("held", ~F.col("accepted")), ("accepted", F.col("accepted"))):
        rows = typed.join(verdicts.filter(wanted).select("source_file"), "source_file", "left_semi")
        folders[name] = publish_version(rows.select(*TAG_LOG_COLUMNS, "source_file"), f"{root}/{name}", name=name)
    return folders


def gated_export_load_job(spark: SparkSession, data_dir: str, max_share: float = MAX_SHARE,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the export files that pass the gate and log how many files and rows did."""
    state = _state_dir(spark, "gated_export_load", data_dir)
    folders = load_accepted(read_table(spark, data_dir, "tag_export"), state, max_share, as_of)
    passed = F.col("accepted")
    counts = spark.read.parquet(folders["files"]).agg(
        F.count_if(passed).alias("files"), F.count_if(~passed).alias("files_held"),
        F.coalesce(F.sum(F.when(passed, F.col("n_rows"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~passed, F.col("n_rows"))), F.lit(0)).alias("rows_held")).first()
    log_run(spark, state, **counts.asDict())
    return spark.read.parquet(folders["accepted"])


# ---- DuckDB SQL stating the same result, used to cross-check the job -------------------

# Files are compared by the sorted lists of their text rows.
GATED_EXPORT_LOAD_SQL = f"""
WITH content AS (SELECT source_file, list_sort(list(CAST(
                   {{'m': monitor_machineno, 'u': timestamp_utc, 's': timestamp_sgt, 'q': quality, 'v': value, 'p': pointname}}
                   AS JSON)::VARCHAR)) AS lines
                 FROM tag_export GROUP BY 1),
typed AS ({INGEST_TAG_EXPORT_SQL.replace("value, pointname,", "value, pointname, source_file,")}),
good AS (SELECT source_file FROM typed GROUP BY 1
         HAVING greatest(count(*) - count(machine_no), count(*) - count(timestamp_utc),
                         count(*) - count(timestamp_sgt)) <= {MAX_SHARE} * count(*))
SELECT machine_no, timestamp_utc, timestamp_sgt, status, value, pointname, ingested_at, source_file
FROM typed SEMI JOIN good USING (source_file)
WHERE source_file NOT IN (SELECT b.source_file FROM content a JOIN content b
                          ON a.source_file < b.source_file AND a.lines = b.lines)
"""
