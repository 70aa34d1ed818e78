"""Reading the stored telemetry tables and publishing results."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindlewise.session import run_dir

# Raw tag log, as loaded from the controllers' export.
TAG_LOG_SCHEMA = T.StructType([
    T.StructField("machine_no", T.ShortType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("timestamp_sgt", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("pointname", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
TAG_LOG_COLUMNS = [f.name for f in TAG_LOG_SCHEMA.fields]

# Landed text export: every field is still text.
TAG_EXPORT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in
    ["monitor_machineno", "timestamp_utc", "timestamp_sgt", "quality", "value",
     "pointname", "source_file"]
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tag_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_log")


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  name: str = "rows") -> int:
    """Replace the table at `path` in full and return the number of rows written.

    The count comes from an observation on the write itself, so the data is
    computed once.  Spark deletes the previous files before it writes, so this is for
    folders that only one run reads; shared tables go through `publish_version`.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("n", 0))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to a fresh folder of this run, for steps that read it several times.

    The files are compressed and columnar, so they take far less room than a checkpoint and
    later steps read only the columns that they use.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version() -> str:
    """A name for a new version of a table or a set of tables; later ones sort higher."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, root: str, version: str) -> str:
    """Let the complete version below `root` be the current one; returns its folder."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/current/{version}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return f"{root}/versions/{version}"


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                    name: str = "rows") -> str:
    """Write `df` as a new version of the table at `root` and return the version's folder.

    Earlier versions stay as they are, so what was read from them stays readable.  The
    marker that makes a version current is written after all its rows.
    """
    version = new_version()
    publish_table(df, f"{root}/versions/{version}", partition_by, name)
    return make_current(df.sparkSession, root, version)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version of a table, if there is one."""
    if not path_exists(spark, f"{root}/current"):
        return None
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/current")
    files = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(markers)
    names = [file.getPath().getName() for file in files]
    return f"{root}/versions/{max(names)}" if names else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whichever Hadoop file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
