"""Production report: one row per cycle with hits, waiting, stopping,
process time and alarm count.

Counter increases and downtime segments are assigned to cycles by as-of
labelling on the cycle start (cycles tile each machine's timeline), instead
of a range join that would compare every pair per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.operators.asof import asof_label
from spindlewise.plans.alarms import ALARM_REPORT_SQL, alarm_report
from spindlewise.plans.common import MACHINE, UTC_ORDER
from spindlewise.plans.staging import publish_and_read
from spindlewise.plans.cycles import (COUNTER_DELTAS_SQL, PRODUCTION_CYCLES_SQL, counter_deltas,
                                      production_cycles, staged_for)
from spindlewise.sources.tables import stored

PRODUCTION_COLUMNS = [
    "production_day", "production_machineno", "production_progname", "production_starttime",
    "production_endtime", "production_hitscount", "production_processtime",
    "production_waitiingtime", "production_stoppingtime", "production_alarmcount",
    "production_hitscountfinish", "production_endtimefinish", "production_timelog",
]
# What the report reads of the staged readings; the other fields need not be decoded.
REPORT_READINGS = [MACHINE, *UTC_ORDER, "opctag", "monitor_progress", "monitor_program", "monitor_nu",
                   "machine_mode", "alarm_alarmcode", "alarm_content"]


def _cycle_struct() -> F.Column:
    return F.struct("cycle_start_sgt", "production_cycle_id", "cycle_end_sgt")


def _cycle_candidates(cycles: DataFrame) -> DataFrame:
    return cycles.select(MACHINE, F.col("cycle_start_sgt").alias("_t"), "cycle_start_sgt",
                         "production_cycle_id", "cycle_end_sgt")


def cycle_measures(cycles: DataFrame, deltas: DataFrame, alarms: DataFrame,
                   chunk_seconds: int) -> DataFrame:
    """Per cycle: counter increases, waiting and stopping seconds and segment count.

    Counter readings and downtime segments are labelled with their cycle in
    one as-of pass (latest cycle start at or before the reading or segment
    start) and reduced in one aggregation.  A reading counts when it lies
    before the cycle end; a segment fits when it ends no later than the cycle
    end (an open cycle takes every segment starting in it, an open segment
    fits only an open cycle).  A zero-length segment exactly on a cycle end
    also fits the cycle ending there, found by an equi-join on that instant.
    """
    none_i = F.lit(None).cast("int")
    points = deltas.select(MACHINE, F.col("ts_start").alias("_t"), F.col("nu_delta").alias("_hits"),
                           F.lit(None).cast("timestamp_ntz").alias("alarm_end"),
                           none_i.alias("_wait"), none_i.alias("_stop"),
                           F.lit(False).alias("_is_alarm"))
    segs = alarms.select(F.col("machine_code").alias(MACHINE), F.col("alarm_start").alias("_t"),
                         none_i.alias("_hits"), "alarm_end",
                         F.col("alarm_waitingtime").alias("_wait"),
                         F.col("alarm_stoppingtime").alias("_stop"), F.lit(True).alias("_is_alarm"))
    labelled = asof_label(points.unionByName(segs), _cycle_candidates(cycles), [MACHINE], "_t",
                          _cycle_struct(), "_c", chunk_seconds)
    c_end = F.col("_c.cycle_end_sgt")
    hit_in = ~F.col("_is_alarm") & (c_end.isNull() | (F.col("_t") < c_end))
    alarm_in = F.col("_is_alarm") & (
        c_end.isNull() | (F.col("alarm_end").isNotNull() & (F.col("alarm_end") <= c_end)))
    kept = labelled.filter(F.col("_c").isNotNull() & (hit_in | alarm_in)).select(
        MACHINE, F.col("_c.production_cycle_id").alias("production_cycle_id"),
        "_hits", "_wait", "_stop", "_is_alarm")
    zero = segs.filter(F.col("alarm_end") == F.col("_t")).alias("z")
    ends = cycles.filter(F.col("cycle_end_sgt").isNotNull()).select(
        F.col(MACHINE).alias("_m"), "cycle_end_sgt", "production_cycle_id").alias("e")
    on_boundary = zero.join(
        ends, F.col(f"z.{MACHINE}").eqNullSafe(F.col("e._m")) &
        (F.col("z._t") == F.col("e.cycle_end_sgt")), "inner").select(
        F.col(f"z.{MACHINE}").alias(MACHINE), "e.production_cycle_id",
        "z._hits", "z._wait", "z._stop", "z._is_alarm")
    return (kept.unionByName(on_boundary)
            .groupBy(MACHINE, "production_cycle_id")
            .agg(F.sum("_hits").alias("hits"), F.sum("_wait").alias("waiting"),
                 F.sum("_stop").alias("stopping"), F.count_if("_is_alarm").alias("n_alarms")))


def _left_join_by_cycle(cycles: DataFrame, measures: DataFrame) -> DataFrame:
    m = measures.withColumnRenamed(MACHINE, "_m").withColumnRenamed("production_cycle_id", "_id")
    cond = F.col(MACHINE).eqNullSafe(F.col("_m")) & (F.col("production_cycle_id") == F.col("_id"))
    return cycles.join(m, cond, "left").drop("_m", "_id")


def production_report(cycles: DataFrame, deltas: DataFrame, alarms: DataFrame,
                      chunk_seconds: int, at_least_one_alarm: bool = True) -> DataFrame:
    """One row per cycle.  The alarm count is at least 1 by default (the report's
    rule); `at_least_one_alarm=False` gives the true count."""
    out = _left_join_by_cycle(cycles, cycle_measures(cycles, deltas, alarms, chunk_seconds))
    waiting = F.coalesce(F.col("waiting"), F.lit(0))
    stopping = F.coalesce(F.col("stopping"), F.lit(0))
    return out.select(
        "production_day",
        F.substring(MACHINE, 1, 20).alias("production_machineno"),
        F.substring("monitor_program", 1, 50).alias("production_progname"),
        F.col("cycle_start_sgt").alias("production_starttime"),
        F.col("cycle_end_sgt").alias("production_endtime"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("production_hitscount"),
        (F.col("cycle_duration_s").cast("long") - waiting - stopping).cast("long")
        .alias("production_processtime"),
        waiting.cast("int").alias("production_waitiingtime"),
        stopping.cast("int").alias("production_stoppingtime"),
        (F.greatest(F.coalesce(F.col("n_alarms"), F.lit(0)), F.lit(1)) if at_least_one_alarm
         else F.coalesce(F.col("n_alarms"), F.lit(0))).cast("int").alias("production_alarmcount"),
        "production_hitscountfinish", "production_endtimefinish",
        F.col("cycle_end_sgt").alias("production_timelog"),
    )


def production_report_from_staged(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    cycles = production_cycles(staged, chunk_seconds)
    deltas = counter_deltas(staged, chunk_seconds)
    alarms = alarm_report(staged, chunk_seconds)
    return production_report(cycles, deltas, alarms, chunk_seconds)


def production_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production table, publish it in full and return it."""
    staged, width = staged_for(spark, data_dir, d.STATUS, d.TOOLS, d.ERROR)
    # cycles and downtime both read the Status readings, which are slow to decode
    readings = stored(staged.select(*REPORT_READINGS), "readings")
    return publish_and_read(spark, production_report_from_staged(readings, width),
                            "production_report", ["production_day"])


# ---- DuckDB SQL stating the same result, used to cross-check the job -------------------

# Hits and alarms attached by plain inequality joins on each cycle's range.
PRODUCTION_REPORT_SQL = f"""
WITH cyc AS ({PRODUCTION_CYCLES_SQL}),
del AS ({COUNTER_DELTAS_SQL}),
alm AS ({ALARM_REPORT_SQL}),
hits AS (SELECT c.monitor_machineno AS m, c.production_cycle_id AS id, sum(d.nu_delta) AS h
         FROM cyc c JOIN del d ON c.monitor_machineno IS NOT DISTINCT FROM d.monitor_machineno
          AND d.ts_start >= c.cycle_start_sgt AND (c.cycle_end_sgt IS NULL OR d.ts_start < c.cycle_end_sgt)
         GROUP BY 1, 2),
al AS (SELECT c.monitor_machineno AS m, c.production_cycle_id AS id, sum(a.alarm_waitingtime) AS w,
              sum(a.alarm_stoppingtime) AS s, count(*) AS n
       FROM cyc c JOIN alm a ON c.monitor_machineno IS NOT DISTINCT FROM a.machine_code
        AND a.alarm_start >= c.cycle_start_sgt
        AND (c.cycle_end_sgt IS NULL OR (a.alarm_end IS NOT NULL AND a.alarm_end <= c.cycle_end_sgt))
       GROUP BY 1, 2)
SELECT c.production_day, substr(c.monitor_machineno, 1, 20) AS production_machineno,
       substr(c.monitor_program, 1, 50) AS production_progname,
       c.cycle_start_sgt AS production_starttime, c.cycle_end_sgt AS production_endtime,
       CAST(coalesce(h.h, 0) AS INTEGER) AS production_hitscount,
       CAST(c.cycle_duration_s - coalesce(al.w, 0) - coalesce(al.s, 0) AS BIGINT) AS production_processtime,
       CAST(coalesce(al.w, 0) AS INTEGER) AS production_waitiingtime,
       CAST(coalesce(al.s, 0) AS INTEGER) AS production_stoppingtime,
       CAST(greatest(coalesce(al.n, 0), 1) AS INTEGER) AS production_alarmcount,
       c.production_hitscountfinish, c.production_endtimefinish,
       c.cycle_end_sgt AS production_timelog
FROM cyc c
LEFT JOIN hits h ON c.monitor_machineno IS NOT DISTINCT FROM h.m AND c.production_cycle_id = h.id
LEFT JOIN al ON c.monitor_machineno IS NOT DISTINCT FROM al.m AND c.production_cycle_id = al.id
"""
