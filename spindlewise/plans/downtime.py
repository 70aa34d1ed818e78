"""Downtime seen from two sides: which alarm codes stop which machines, and how much of each
downtime segment falls inside each production cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.operators.asof import asof_label
from spindlewise.plans.alarms import ALARM_REPORT_SQL, alarm_report, alarm_report_job
from spindlewise.plans.common import MACHINE
from spindlewise.plans.cycles import PRODUCTION_CYCLES_SQL, production_cycles, staged_for
from spindlewise.plans.staging import publish_and_read


def alarm_code_matrix(alarms: DataFrame) -> DataFrame:
    """Downtime segments per machine (rows) and alarm code (columns `code_...`, by code).

    Every code of the alarm report gets a column.  The codes are brought to the driver to
    name the columns; controllers have a fixed list of them.
    """
    codes = [r.alarm_code for r in alarms.select("alarm_code").distinct().orderBy("alarm_code").collect()]
    counts = alarms.groupBy("machine_code").pivot("alarm_code", codes).agg(F.count(F.lit(1)))
    return counts.select("machine_code", *[
        F.coalesce(F.col(f"`{code}`"), F.lit(0)).alias(f"code_{code}") for code in codes])


def cycle_alarm_overlap(cycles: DataFrame, alarms: DataFrame, chunk_seconds: int) -> DataFrame:
    """The part of each downtime segment inside each cycle, one row per pair that overlaps.

    Cycles follow each other without gaps, and so do segments.  A shared piece therefore
    starts where one of the two starts while the other is under way, so labelling each start
    with the other side's latest start finds every piece once, without a range join.
    """
    def lasting(start, end):
        return F.col(end).isNull() | (F.col(end) > F.col(start))

    c = cycles.filter(lasting("cycle_start_sgt", "cycle_end_sgt")).select(
        MACHINE, F.col("cycle_start_sgt").alias("overlap_start"),
        F.struct("cycle_start_sgt", "production_cycle_id", "cycle_end_sgt").alias("_cycle"))
    s = alarms.filter(lasting("alarm_start", "alarm_end")).select(
        F.col("machine_code").alias(MACHINE), F.col("alarm_start").alias("overlap_start"),
        F.struct("alarm_start", "alarm_end", "alarm_code", "alarm_machinestate").alias("_segment"))
    keys, time = [MACHINE], "overlap_start"
    at_segment = asof_label(s, c, keys, time, F.col("_cycle"), "_cycle", chunk_seconds)
    at_cycle = asof_label(c, s, keys, time, F.col("_segment"), "_segment", chunk_seconds) \
        .filter(F.col("_segment.alarm_start") < F.col(time))
    cycle_end, segment_end = F.col("_cycle.cycle_end_sgt"), F.col("_segment.alarm_end")
    pieces = at_segment.unionByName(at_cycle).filter(
        F.col("_cycle").isNotNull() & (cycle_end.isNull() | (cycle_end > F.col(time))) &
        (segment_end.isNull() | (segment_end > F.col(time))))
    return pieces.withColumn("overlap_end", F.least(cycle_end, segment_end)).select(
        MACHINE, "_cycle.production_cycle_id", "_segment.alarm_start", "_segment.alarm_code",
        "_segment.alarm_machinestate", time, "overlap_end",
        du.rounded_seconds(time, "overlap_end").alias("overlap_s"))


def alarm_code_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the alarm table, which is built and published first."""
    return alarm_code_matrix(alarm_report_job(spark, data_dir))


def cycle_alarm_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycles and alarm tables, publish them and compare what was stored."""
    staged, width = staged_for(spark, data_dir, d.STATUS, d.ERROR)
    cycles = publish_and_read(spark, production_cycles(staged, width), "production_cycles", ["production_day"])
    alarms = publish_and_read(spark, alarm_report(staged, width), "alarm_report", ["alarm_day"])
    return cycle_alarm_overlap(cycles, alarms, width)


# ---- DuckDB SQL stating the same result, used to cross-check the job -------------------

CYCLE_ALARM_OVERLAP_SQL = f"""
WITH c AS ({PRODUCTION_CYCLES_SQL}), a AS ({ALARM_REPORT_SQL}),
o AS (SELECT monitor_machineno, production_cycle_id, alarm_start, alarm_code, alarm_machinestate,
             greatest(cycle_start_sgt, alarm_start) AS s, least(cycle_end_sgt, alarm_end) AS e
      FROM c JOIN a ON c.monitor_machineno IS NOT DISTINCT FROM a.machine_code
       AND (cycle_end_sgt IS NULL OR (cycle_end_sgt > alarm_start AND cycle_end_sgt > cycle_start_sgt))
       AND (alarm_end IS NULL OR (alarm_end > cycle_start_sgt AND alarm_end > alarm_start)))
SELECT monitor_machineno, production_cycle_id, alarm_start, alarm_code, alarm_machinestate,
       s AS overlap_start, e AS overlap_end,
       CAST(round(date_diff('microsecond', s, e) / 1000000.0) AS INTEGER) AS overlap_s
FROM o
"""
