"""Production cycles and counter increases per machine.

A cycle starts at a Status reading whose progress is above zero while the
previous reading's progress was zero (or there was none); it lasts until the
next cycle starts, so it includes its idle tail.  Counter increases are the
rises of the cumulative hit counter between consecutive positive readings.
Both are ordered per machine with chunked windows (operators.sequence) so a
busy machine does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.plans.common import (MACHINE, UTC_ORDER, chunk_seconds_for,
                                      machine_sequence, ordered_by)
from spindlewise.plans.staging import STAGED_READINGS_SQL, publish_and_read, staged_readings
from spindlewise.sources.tables import tag_log

CYCLE_COLUMNS = [
    "production_day", "monitor_machineno", "monitor_program", "cycle_start_sgt",
    "cycle_end_sgt", "cycle_duration_s", "cycle_duration_mins", "cycle_duration_hrs",
    "production_hitscountfinish", "production_endtimefinish", "production_cycle_id",
]


def assign_cycles(progress: DataFrame, chunk_seconds: int) -> DataFrame:
    """Number each machine's progress readings by the cycle they belong to.

    Readings before the machine's first start get id 0.
    """
    seq = machine_sequence(ordered_by(UTC_ORDER, "monitor_progress"), "timestamp_utc", chunk_seconds)
    s = seq.neighbours(progress, prev={"_prev_progress": "monitor_progress"})
    starts = ((F.col("monitor_progress") > 0) &
              (F.col("_prev_progress").isNull() | (F.col("_prev_progress") == 0))).cast("long")
    s = seq.running(s.withColumn("_start", starts), "production_cycle_id", "_start", "sum")
    return seq.finish(s).drop("_prev_progress", "_start")


def summarize_cycles(numbered: DataFrame, chunk_seconds: int) -> DataFrame:
    """One row per cycle: earliest local time, greatest program, next start as end."""
    cycles = (numbered.filter(F.col("production_cycle_id") > 0)
              .groupBy(MACHINE, "production_cycle_id")
              .agg(F.min("timestamp_sgt").alias("cycle_start_sgt"),
                   F.max("monitor_program").alias("monitor_program")))
    seq = machine_sequence(["cycle_start_sgt", "production_cycle_id"], "cycle_start_sgt",
                           chunk_seconds)
    cycles = seq.finish(seq.neighbours(cycles, next={"cycle_end_sgt": "cycle_start_sgt"}))
    secs = du.rounded_seconds("cycle_start_sgt", "cycle_end_sgt")
    has_end = F.col("cycle_end_sgt").isNotNull()
    return (cycles
            .withColumn("cycle_duration_s", secs)
            .filter(F.col("cycle_duration_s").isNull() | (F.col("cycle_duration_s") >= 0))
            .select(F.to_date("cycle_start_sgt").alias("production_day"), MACHINE,
                    "monitor_program", "cycle_start_sgt", "cycle_end_sgt", "cycle_duration_s",
                    du.rounded_ratio("cycle_duration_s", 60).alias("cycle_duration_mins"),
                    du.rounded_ratio("cycle_duration_s", 3600).alias("cycle_duration_hrs"),
                    has_end.alias("production_hitscountfinish"),
                    has_end.alias("production_endtimefinish"),
                    F.col("production_cycle_id").cast("long")))


def production_cycles(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    progress = staged.filter((F.col("opctag") == d.STATUS) &
                             F.col("monitor_progress").isNotNull()).select(
        MACHINE, *UTC_ORDER, "monitor_progress", "monitor_program")
    return summarize_cycles(assign_cycles(progress, chunk_seconds), chunk_seconds)


def counter_deltas(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """Increases of each machine's cumulative hit counter between positive readings."""
    tools = staged.filter((F.col("opctag") == d.TOOLS) & (F.col("monitor_nu") > 0)).select(
        MACHINE, *UTC_ORDER, "monitor_nu")
    seq = machine_sequence(ordered_by(UTC_ORDER, "monitor_nu"), "timestamp_utc", chunk_seconds)
    s = seq.finish(seq.neighbours(tools, prev={"prev_nu": "monitor_nu"},
                                  next={"ts_end": "timestamp_sgt"}))
    nu, prev = F.col("monitor_nu"), F.col("prev_nu")
    delta = F.when(prev.isNull() | (nu <= prev), F.lit(0)).otherwise(nu - prev)
    return s.select(MACHINE, F.to_date("timestamp_sgt").alias("production_day"),
                    F.col("timestamp_sgt").alias("ts_start"), "ts_end",
                    nu.alias("nu"), prev.alias("prev_nu"), delta.cast("int").alias("nu_delta"))


def staged_for(spark: SparkSession, data_dir: str, *tags: str) -> tuple[DataFrame, int]:
    """Staged readings of the given tags, and the chunk width for the tag log."""
    raw = tag_log(spark, data_dir)
    width = chunk_seconds_for(raw)
    return staged_readings(raw, tags), width


def production_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycles table, publish it in full and return it."""
    staged, width = staged_for(spark, data_dir, d.STATUS)
    return publish_and_read(spark, production_cycles(staged, width), "production_cycles",
                            ["production_day"])


def counter_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counter increase table, publish it in full and return it."""
    staged, width = staged_for(spark, data_dir, d.TOOLS)
    return publish_and_read(spark, counter_deltas(staged, width), "counter_deltas",
                            ["production_day"])


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

_UTC_ORDER_SQL = ("timestamp_utc, value NULLS FIRST, ingested_at, timestamp_sgt, "
                  "status NULLS FIRST, pointname NULLS FIRST")

# Progress readings with the number of the cycle that they belong to, by plain per-machine windows.
PROGRESS_NUMBERED_SQL = f"""
SELECT *, sum(CASE WHEN monitor_progress > 0 AND (prev_p IS NULL OR prev_p = 0) THEN 1 ELSE 0 END)
          OVER (PARTITION BY monitor_machineno ORDER BY {_UTC_ORDER_SQL}
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cid
FROM (SELECT *, lag(monitor_progress) OVER (PARTITION BY monitor_machineno ORDER BY {_UTC_ORDER_SQL}) AS prev_p
      FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Status' AND monitor_progress IS NOT NULL) f
"""

PRODUCTION_CYCLES_SQL = f"""
WITH g AS ({PROGRESS_NUMBERED_SQL}),
c AS (SELECT monitor_machineno, cid, min(timestamp_sgt) AS s, max(monitor_program) AS p
      FROM g WHERE cid > 0 GROUP BY monitor_machineno, cid),
e AS (SELECT *, lead(s) OVER (PARTITION BY monitor_machineno ORDER BY s, cid) AS en FROM c),
d AS (SELECT *, CAST(round(date_diff('microsecond', s, en) / 1000000.0) AS INTEGER) AS dur FROM e)
SELECT CAST(s AS DATE) AS production_day, monitor_machineno, p AS monitor_program,
       s AS cycle_start_sgt, en AS cycle_end_sgt, dur AS cycle_duration_s,
       CAST(CAST((dur * 100 + 30) // 60 AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS cycle_duration_mins,
       CAST(CAST((dur * 100 + 1800) // 3600 AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS cycle_duration_hrs,
       en IS NOT NULL AS production_hitscountfinish, en IS NOT NULL AS production_endtimefinish,
       CAST(cid AS BIGINT) AS production_cycle_id
FROM d WHERE dur IS NULL OR dur >= 0
"""

COUNTER_DELTAS_SQL = f"""
WITH t AS (SELECT * FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Tools' AND monitor_nu > 0),
w AS (SELECT *, lag(monitor_nu) OVER (PARTITION BY monitor_machineno ORDER BY {_UTC_ORDER_SQL}) AS prev_nu,
             lead(timestamp_sgt) OVER (PARTITION BY monitor_machineno ORDER BY {_UTC_ORDER_SQL}) AS ts_end
      FROM t)
SELECT monitor_machineno, CAST(timestamp_sgt AS DATE) AS production_day, timestamp_sgt AS ts_start,
       ts_end, monitor_nu AS nu, prev_nu,
       CAST(CASE WHEN prev_nu IS NULL OR monitor_nu <= prev_nu THEN 0 ELSE monitor_nu - prev_nu END
            AS INTEGER) AS nu_delta
FROM w
"""
