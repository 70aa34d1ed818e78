"""Freshness and arrival monitoring of the raw tag log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, chunk_seconds_for, machine_sequence
from spindlewise.sources.tables import tag_log

FRESHNESS_LIMIT_MINUTES = 30


def utc_micros(ntz) -> Column:
    """Microseconds since 1970 of a naive UTC timestamp, independent of session zone."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def freshness(raw: DataFrame, as_of: str = DEFAULT_AS_OF,
              limit_minutes: float = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Machines whose newest reading is older than the limit at `as_of` (UTC)."""
    newest = raw.groupBy(d.machine_code("machine_no").alias(MACHINE)).agg(
        F.max("timestamp_utc").alias("last_reading_utc"))
    as_of_us = utc_micros(F.lit(as_of).cast("timestamp_ntz"))
    lag = (as_of_us - utc_micros("last_reading_utc")) / 60e6
    return (newest.withColumn("lag_minutes", lag.cast("double"))
            .filter(F.col("lag_minutes") > limit_minutes)
            .select(MACHINE, "last_reading_utc", "lag_minutes"))


def late_arrivals(raw: DataFrame, limit_minutes: float = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Per machine and local day: rows, rows loaded late, and the worst lag in minutes."""
    lag = (F.unix_micros(F.col("ingested_at")) - utc_micros("timestamp_utc")) / 60e6
    return (raw.select(d.machine_code("machine_no").alias(MACHINE),
                       F.to_date("timestamp_sgt").alias("reading_day"), lag.alias("lag"))
            .groupBy(MACHINE, "reading_day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("lag") > limit_minutes).alias("n_late"),
                 F.max("lag").cast("double").alias("max_lag_minutes")))


def silent_periods(raw: DataFrame, chunk_seconds: int,
                   limit_minutes: float = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Gaps longer than the limit between consecutive readings of a machine."""
    rows = raw.select(d.machine_code("machine_no").alias(MACHINE), "timestamp_utc")
    seq = machine_sequence(["timestamp_utc"], "timestamp_utc", chunk_seconds)
    s = seq.finish(seq.neighbours(rows, prev={"gap_start": "timestamp_utc"}))
    minutes = (utc_micros("timestamp_utc") - utc_micros("gap_start")) / 60e6
    return (s.withColumn("gap_minutes", minutes.cast("double"))
            .filter(F.col("gap_minutes") > limit_minutes)
            .select(MACHINE, "gap_start", F.col("timestamp_utc").alias("gap_end"), "gap_minutes"))


def freshness_check_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    return freshness(tag_log(spark, data_dir), as_of)


def late_arrivals_job(spark: SparkSession, data_dir: str):
    return late_arrivals(tag_log(spark, data_dir))


def silent_periods_job(spark: SparkSession, data_dir: str):
    raw = tag_log(spark, data_dir)
    return silent_periods(raw, chunk_seconds_for(raw))



# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

_CODE_SQL = "CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END"

FRESHNESS_CHECK_SQL = f"""
SELECT monitor_machineno, last_reading_utc, lag_minutes FROM (
  SELECT {_CODE_SQL} AS monitor_machineno, max(timestamp_utc) AS last_reading_utc,
         date_diff('microsecond', max(timestamp_utc), TIMESTAMP '2025-03-01 00:00:00') / 60000000.0
           AS lag_minutes
  FROM tag_log GROUP BY 1) t
WHERE lag_minutes > 30
"""

LATE_ARRIVALS_SQL = f"""
SELECT monitor_machineno, reading_day, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 30) AS n_late, max(lag) AS max_lag_minutes
FROM (SELECT {_CODE_SQL} AS monitor_machineno, CAST(timestamp_sgt AS DATE) AS reading_day,
             (epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 60000000.0 AS lag
      FROM tag_log) t
GROUP BY 1, 2
"""

SILENT_PERIODS_SQL = f"""
SELECT monitor_machineno, gap_start, gap_end, gap_minutes FROM (
  SELECT {_CODE_SQL} AS monitor_machineno,
         lag(timestamp_utc) OVER (PARTITION BY {_CODE_SQL} ORDER BY timestamp_utc) AS gap_start,
         timestamp_utc AS gap_end,
         date_diff('microsecond', lag(timestamp_utc) OVER (PARTITION BY {_CODE_SQL} ORDER BY timestamp_utc),
                   timestamp_utc) / 60000000.0 AS gap_minutes
  FROM tag_log) t
WHERE gap_minutes > 30
"""
