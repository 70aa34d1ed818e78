"""Loading the landed text export into the typed raw tag log.

The export arrives as CSV text, one file per UTC hour, sometimes delivered
twice.  It is read under a declared all-text schema (no inference pass),
typed with guarded casts so that a bad field becomes NULL without dropping
its row, and then published, merged or appended file by file.
"""

from __future__ import annotations

import csv
import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spindlewise.operators import checks as q
from spindlewise.session import output_dir
from spindlewise.sources.tables import (TAG_EXPORT_SCHEMA, TAG_LOG_COLUMNS, path_exists,
                                        current_version, publish_table, publish_version, read_table, tag_log)

DEFAULT_AS_OF = "2025-03-01 00:00:00"
LOCAL_OFFSET_HOURS = 8
RE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
RE_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
READING_KEY = ["machine_no", "timestamp_utc", "pointname"]
LATEST_RANK = ["ingested_at", "value", "status", "timestamp_sgt"]


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder by the column names in their first lines."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"))
    first = lines.withColumn("row", F.monotonically_increasing_id()).filter("block = 0") \
        .groupBy("file").agg(F.min_by("value", "row").alias("header")) \
        .groupBy("header").agg(F.collect_list("file").alias("files"))
    return {tuple(next(csv.reader([row.header.removeprefix("\ufeff")]), [])): row.files for row in first.collect()}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed export CSV files as text, whatever the order of their columns.

    Columns are found by the names in each file's header, case ignored; others are left out,
    and a file that lacks one raises an error.  Adds `source_file`, the name of the file, and
    `broken_line`, the text of a line with more or fewer fields than its header (else NULL).
    """
    wanted = [f.name for f in TAG_EXPORT_SCHEMA if f.name != "source_file"]
    parts = []
    for header, files in file_headers(spark, path).items():
        names = [name.strip().lower() for name in header]
        missing = [name for name in wanted if name not in names]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        schema = ", ".join([*(f"c{i} string" for i in range(len(names))), "broken_line string"])
        rows = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "broken_line")
                .option("columnPruning", False).csv(files))
        parts.append(rows.select(*[F.col(f"c{names.index(name)}").alias(name) for name in wanted], "broken_line",
                                 F.col("_metadata.file_name").alias("source_file")))
    if not parts:
        return spark.createDataFrame([], TAG_EXPORT_SCHEMA).withColumn("broken_line", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, parts)


def load_export_csv(spark: SparkSession, path: str, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load a folder of CSV exports into the tables `rows`, `rejected` and `files` below `root`.

    `files` has the rows loaded and the lines rejected per file.  Returns the loaded rows.
    """
    text = spark.read.parquet(publish_version(read_export_csv(spark, path), f"{root}/lines", name="table"))
    broken = F.col("broken_line").isNotNull()
    publish_version(text.filter(broken).select("source_file", "broken_line"), f"{root}/rejected", name="table")
    publish_version(text.groupBy("source_file").agg(F.count_if(~broken).alias("n_loaded"), F.count_if(broken).alias("n_rejected")),
                    f"{root}/files", name="table")
    return spark.read.parquet(publish_version(type_export(text.filter(~broken), as_of, keep_file=True), f"{root}/rows", name="table"))


def typed_timestamp(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(RE_TIMESTAMP), t.try_cast("timestamp_ntz"))


def typed_int(text, type_name: str) -> Column:
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(RE_WHOLE_NUMBER), t.try_cast(type_name))


def type_export(text: DataFrame, as_of: str = DEFAULT_AS_OF, keep_file: bool = False) -> DataFrame:
    """Type export text rows into the raw tag log schema."""
    cols = [
        typed_int("monitor_machineno", "smallint").alias("machine_no"),
        typed_timestamp("timestamp_utc").alias("timestamp_utc"),
        typed_timestamp("timestamp_sgt").alias("timestamp_sgt"),
        typed_int("quality", "int").alias("status"),
        F.col("value"), F.col("pointname"),
        F.lit(as_of).cast("timestamp").alias("ingested_at"),
    ]
    if keep_file:
        cols.append(F.col("source_file"))
    return text.select(*cols)


def export_file_report(text: DataFrame) -> DataFrame:
    """Per export file: rows, fields failing to type, clock mismatches and time range."""
    typed = text.select(
        "source_file", typed_int("monitor_machineno", "smallint").alias("m"),
        typed_timestamp("timestamp_utc").alias("u"), typed_timestamp("timestamp_sgt").alias("s"),
        F.col("quality"), typed_int("quality", "int").alias("qi"))
    offset = F.timestamp_add("HOUR", F.lit(LOCAL_OFFSET_HOURS), F.col("u"))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("m").isNull()).alias("n_bad_machine"),
        F.count_if(F.col("u").isNull()).alias("n_bad_utc"),
        F.count_if(F.col("s").isNull()).alias("n_bad_sgt"),
        F.count_if(F.col("quality").isNotNull() & (F.col("quality") != "") &
                   F.col("qi").isNull()).alias("n_bad_quality"),
        F.count_if(F.col("u").isNotNull() & F.col("s").isNotNull() &
                   (F.col("s") != offset)).alias("n_bad_offset"),
        F.min("u").alias("first_utc"), F.max("u").alias("last_utc"))


def ingest(text: DataFrame, target: str, as_of: str = DEFAULT_AS_OF) -> int:
    """Type the export and replace the raw table at `target` in full; returns rows written.

    A rerun after a stop overwrites whatever a failed attempt left, so the
    table is never partial or doubled once a run completes.
    """
    return publish_table(type_export(text, as_of), target, name="ingest")


def merge_batch(raw: DataFrame, text: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Upsert a typed export batch into the raw log: one row per reading key.

    One aggregation per key picks the winner (latest load, then payload,
    quality and local time; NULL lowest) and notes whether the key was
    already stored.  Adds `_from_batch` (winner came from the batch) and
    `_existed` (1 when the key was already stored).
    """
    batch = type_export(text, as_of).filter(
        F.col("machine_no").isNotNull() & F.col("timestamp_utc").isNotNull())
    # a stored row wins over its exact copy in the batch
    both = (raw.select(*TAG_LOG_COLUMNS).withColumn("_src", F.lit(2))
            .unionByName(batch.withColumn("_src", F.lit(1))))
    rest = [c for c in TAG_LOG_COLUMNS if c not in READING_KEY + LATEST_RANK]
    best = F.max(F.struct(*LATEST_RANK, *rest, "_src")).alias("_best")
    merged = both.groupBy(*READING_KEY).agg(
        best, F.max(F.when(F.col("_src") == 2, F.lit(1)).otherwise(F.lit(0))).alias("_existed"))
    return merged.select(*READING_KEY, *[F.col(f"_best.{c}").alias(c) for c in LATEST_RANK + rest],
                         (F.col("_best._src") == 1).alias("_from_batch"), "_existed") \
        .select(*TAG_LOG_COLUMNS, "_from_batch", "_existed")


def merge_into(raw: DataFrame, text: DataFrame, root: str,
               as_of: str = DEFAULT_AS_OF) -> dict:
    """Publish the merged raw table as a version below `root`; report rows written, inserted and replaced."""
    merged = merge_batch(raw, text, as_of)
    obs = Observation("merge")
    observed = merged.observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_from_batch") & (F.col("_existed") == 0)).alias("inserted"),
        F.count_if(F.col("_from_batch") & (F.col("_existed") == 1)).alias("replaced"))
    publish_version(observed.select(*TAG_LOG_COLUMNS), root, name="table")
    return dict(obs.get)


def ingest_files(text: DataFrame, target: str, ledger: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Append the rows of every export file not yet loaded, exactly once per file.

    Each file is its own partition of `target` (partition column
    `source_file`), written with dynamic partition overwrite: a file that an
    interrupted run left half-written is replaced whole.  A file is recorded
    in the `ledger` table only after its rows are committed, and recorded
    files are skipped, so any number of stops and restarts loads each file
    once.  Returns rows and files loaded by this run.
    """
    spark = text.sparkSession
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).select("source_file")
    else:
        done = spark.createDataFrame([], "source_file string")
    pending = text.join(done, "source_file", "left_anti")
    typed = type_export(pending, as_of, keep_file=True)
    rows = Observation("rows")
    typed = typed.observe(rows, F.count(F.lit(1)).alias("rows"))
    (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(target))
    files = Observation("files")
    (pending.select("source_file").distinct()
     .observe(files, F.count(F.lit(1)).alias("files"))
     .write.mode("append").parquet(ledger))
    return {"rows": int(rows.get.get("rows", 0)), "files": int(files.get.get("files", 0))}


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    schema = "machine_no smallint, timestamp_utc timestamp_ntz, timestamp_sgt timestamp_ntz, " \
             "status int, value string, pointname string, ingested_at timestamp, source_file string"
    return spark.read.schema(schema).parquet(target)


# ---- jobs ----------------------------------------------------------------------

def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Per-input folder for a job's published tables and restart state."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{job}/{tag}"


def log_run(spark: SparkSession, state: str, **counts: int) -> None:
    """Add a row with the counts of one run to the table `runs` below a job's folder."""
    row = spark.range(1).select(F.current_timestamp().alias("finished_at"),
                                *[F.lit(int(n)).cast("long").alias(name) for name, n in counts.items()])
    row.coalesce(1).write.mode("append").parquet(f"{state}/runs")


def ingest_tag_export_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    """Load the landed export as the current version of the raw table and log its row count."""
    state = _state_dir(spark, "ingest_tag_export", data_dir)
    rows = Observation("ingest")
    typed = type_export(read_table(spark, data_dir, "tag_export"), as_of).observe(rows, F.count(F.lit(1)).alias("rows"))
    version = publish_version(typed, f"{state}/tag_log", name="table")
    log_run(spark, state, **rows.get)
    return spark.read.parquet(version)


def export_file_report_job(spark, data_dir):
    return export_file_report(read_table(spark, data_dir, "tag_export"))


def check_export_frequencies_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    text = read_table(spark, data_dir, "tag_export")
    loaded = ingest_tag_export_job(spark, data_dir, as_of)
    return q.same_frequencies(text, "pointname", loaded, "pointname", "pointname")


def merge_tag_batch_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Merge the raw log and the landed batch into the stored table; log rows inserted and replaced.

    The log is merged in again each time, so readings that it has gained since are not missed.
    """
    state = _state_dir(spark, "merge_tag_batch", data_dir)
    raw, stored = tag_log(spark, data_dir), current_version(spark, f"{state}/tag_log")
    if stored:
        raw = raw.unionByName(spark.read.parquet(stored))
    log_run(spark, state, **merge_into(raw, read_table(spark, data_dir, "tag_export"), f"{state}/tag_log", as_of))
    return spark.read.parquet(current_version(spark, f"{state}/tag_log"))


def resume_export_ingest_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    state = _state_dir(spark, "resume_export_ingest", data_dir)
    log_run(spark, state, **ingest_files(read_table(spark, data_dir, "tag_export"), state + "/tag_log",
                                         state + "/loaded_files", as_of))
    return read_ingested(spark, state + "/tag_log").select(*TAG_LOG_COLUMNS, "source_file")


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

# Export text typed with the same guards (load instant 2025-03-01 00:00:00 UTC).
INGEST_TAG_EXPORT_SQL = r"""
SELECT
  CASE WHEN regexp_matches(trim(monitor_machineno, ' '), '^[+-]?[0-9]+$')
       THEN TRY_CAST(trim(monitor_machineno, ' ') AS SMALLINT) END AS machine_no,
  CASE WHEN regexp_matches(timestamp_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(timestamp_utc AS TIMESTAMP) END AS timestamp_utc,
  CASE WHEN regexp_matches(timestamp_sgt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(timestamp_sgt AS TIMESTAMP) END AS timestamp_sgt,
  CASE WHEN regexp_matches(trim(quality, ' '), '^[+-]?[0-9]+$')
       THEN TRY_CAST(trim(quality, ' ') AS INTEGER) END AS status,
  value, pointname, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS ingested_at
FROM tag_export
"""

EXPORT_FILE_REPORT_SQL = f"""
WITH t AS (SELECT e.source_file, e.quality, i.*
           FROM (SELECT *, row_number() OVER () AS rid FROM tag_export) e
           JOIN (SELECT *, row_number() OVER () AS rid FROM ({INGEST_TAG_EXPORT_SQL}) x) i USING (rid))
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE machine_no IS NULL) AS n_bad_machine,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS n_bad_utc,
       count(*) FILTER (WHERE timestamp_sgt IS NULL) AS n_bad_sgt,
       count(*) FILTER (WHERE quality IS NOT NULL AND quality <> '' AND status IS NULL) AS n_bad_quality,
       count(*) FILTER (WHERE timestamp_utc IS NOT NULL AND timestamp_sgt IS NOT NULL
                          AND timestamp_sgt <> timestamp_utc + INTERVAL 8 HOUR) AS n_bad_offset,
       min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM t GROUP BY source_file
"""

CHECK_EXPORT_FREQUENCIES_SQL = f"""
WITH a AS (SELECT pointname, count(*) AS n_records FROM tag_export GROUP BY 1),
b AS (SELECT pointname, count(*) AS n_records FROM ({INGEST_TAG_EXPORT_SQL}) i GROUP BY 1)
SELECT 'a' AS which_side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b) x
UNION ALL
SELECT 'b' AS which_side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a) y
"""

_LATEST_ROW_SQL = """
SELECT machine_no, timestamp_utc, timestamp_sgt, status, value, pointname, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_no, timestamp_utc, pointname
                               ORDER BY ingested_at DESC, value DESC NULLS LAST, status DESC NULLS LAST,
                                        timestamp_sgt DESC) AS rn
  FROM ({rows}) u) r
WHERE rn = 1
"""

LATEST_READING_DEDUPE_SQL = _LATEST_ROW_SQL.format(rows="SELECT * FROM tag_log")

MERGE_TAG_BATCH_SQL = _LATEST_ROW_SQL.format(rows=f"""
  SELECT * FROM tag_log
  UNION ALL
  SELECT * FROM ({INGEST_TAG_EXPORT_SQL}) b WHERE machine_no IS NOT NULL AND timestamp_utc IS NOT NULL""")
