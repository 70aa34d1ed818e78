"""Session helpers: defaults a job expects and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock (naive local and UTC times are
# stored as timestamp_ntz, zoned load times as timestamp) and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spindlewise.outputDir"


def build_session(master: str | None = None, app_name: str = "spindlewise",
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that cut lineage or keep restart state write below it.  Where the
    setting is absent the session's warehouse folder, which a cluster shares as
    well, takes its place.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or \
        sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or \
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/spindlewise_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for published tables when a job is not given a target.

    `spindlewise.outputDir` if set, else below the shared folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark) + "/spindlewise_tables"
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
