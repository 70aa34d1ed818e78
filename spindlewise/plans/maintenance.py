"""Figures for planning maintenance: how often machines stop and recover, how long each
tool stays mounted, and how far the completion forecast was off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.functions.keys import safe_divide
from spindlewise.operators.asof import asof_label
from spindlewise.operators.intervals import overlap_join, plan_bin_micros
from spindlewise.plans.alarms import ALARM_REPORT_SQL, alarm_report, mode_readings
from spindlewise.plans.common import MACHINE, SGT_ORDER, UTC_ORDER, machine_sequence
from spindlewise.plans.cycles import PROGRESS_NUMBERED_SQL, assign_cycles, staged_for
from spindlewise.plans.snapshot import forecast_columns
from spindlewise.plans.staging import STAGED_READINGS_SQL
from spindlewise.session import shared_dir
from spindlewise.sources.tables import read_table


def machine_reliability(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """Per machine: stops, their seconds, working seconds, and the mean time to recover
    from a stop and to work between stops.

    A stop is an unbroken run of stopping modes and lasts until the next reading of any
    other mode, so work ends it.  The run a machine is still in is not counted yet.
    """
    seq = machine_sequence(SGT_ORDER, "timestamp_sgt", chunk_seconds)
    m = seq.finish(seq.neighbours(
        mode_readings(staged), prev={"_prev_mode": "machine_mode"},
        next={"_next_mode": "machine_mode", "_next": "timestamp_sgt"}))
    time = F.col("timestamp_sgt")
    stopped = F.col("machine_mode").isin(*d.STOPPING_MODES)
    begins = stopped & ~F.coalesce(F.col("_prev_mode").isin(*d.STOPPING_MODES), F.lit(False))
    lasts = du.micros_between(time, "_next")
    sums = m.groupBy(MACHINE).agg(
        F.count_if(stopped & ~F.col("_next_mode").isin(*d.STOPPING_MODES)).alias("n_stops"),
        F.sum(F.when(stopped, lasts)).alias("_stopped"),
        F.sum(F.when(F.col("machine_mode").isin(*d.WORKING_MODES), lasts)).alias("_worked"),
        F.max(F.when(begins, time)).alias("_last_stop"),
        F.max(F.when(stopped & F.col("_next").isNull(), time)).alias("_still_stopped"))
    open_run = F.coalesce(du.micros_between("_last_stop", "_still_stopped"), F.lit(0))
    return (sums.select(
        MACHINE, "n_stops",
        ((F.coalesce(F.col("_stopped"), F.lit(0)) - open_run) / 1e6).alias("stopped_s"),
        (F.coalesce(F.col("_worked"), F.lit(0)) / 1e6).alias("working_s"))
        .withColumn("mean_recovery_s", safe_divide("stopped_s", "n_stops"))
        .withColumn("mean_between_stops_s", safe_divide("working_s", "n_stops")))


def stops(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """The stops that `machine_reliability` counts, one row each: stop_start and stop_end by the local clock."""
    seq = machine_sequence(SGT_ORDER, "timestamp_sgt", chunk_seconds)
    m = mode_readings(staged).withColumn("_stopped", F.col("machine_mode").isin(*d.STOPPING_MODES))
    m = seq.neighbours(m, prev={"_before": "_stopped"})
    turns = m.filter(~F.col("_stopped").eqNullSafe(F.col("_before")))
    return seq.finish(seq.neighbours(turns, next={"stop_end": "timestamp_sgt"})) \
        .filter(F.col("_stopped") & F.col("stop_end").isNotNull()) \
        .select(MACHINE, F.col("timestamp_sgt").alias("stop_start"), "stop_end")


def joint_stops(stopped: DataFrame, roster: DataFrame) -> DataFrame:
    """Pairs of machines of one hall that stood stopped at the same time: how often, how long and since when."""
    in_hall = stopped.join(roster.select(F.col("machine_code").alias(MACHINE), "hall"), MACHINE) \
        .withColumnRenamed(MACHINE, "machine").checkpoint()
    pairs = overlap_join(in_hall, in_hall, ["hall"], "stop_start", "stop_end",
                         plan_bin_micros(in_hall, "stop_start", "stop_end")) \
        .filter(F.col("machine") < F.col("other_machine"))
    return pairs.groupBy("hall", F.col("machine").alias("machine_a"), F.col("other_machine").alias("machine_b")).agg(
        F.count(F.lit(1)).alias("n_joint_stops"),
        (F.sum(du.micros_between("overlap_start", "overlap_end")) / 1e6).alias("joint_s"),
        F.min("overlap_start").alias("first_joint_sgt"))


def program_changeovers(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """Every change of program between two consecutive working readings, with the time between them."""
    work = staged.filter((F.col("opctag") == d.STATUS) & F.col("machine_mode").isin(*d.WORKING_MODES) &
                         F.col("monitor_program").isNotNull()).select(MACHINE, *SGT_ORDER, "monitor_program")
    seq = machine_sequence(SGT_ORDER, "timestamp_sgt", chunk_seconds)
    w = seq.finish(seq.neighbours(work, prev={"from_program": "monitor_program", "last_work_sgt": "timestamp_sgt"}))
    return w.filter(F.col("from_program") != F.col("monitor_program")).select(
        MACHINE, "from_program", F.col("monitor_program").alias("to_program"), "last_work_sgt",
        F.col("timestamp_sgt").alias("first_work_sgt"),
        (du.micros_between("last_work_sgt", "timestamp_sgt") / 1e6).alias("changeover_s"))


def alarm_context(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """The tool, its diameter and the job's progress at the start of each downtime segment.

    Each comes from the machine's latest reading up to then that reports it.
    """
    rank = ["timestamp_sgt", "timestamp_utc", "value"]
    sources = {"_tool": (d.TOOLS, F.col("monitor_toolno").isNotNull(), ["monitor_toolno", "monitor_nu"]),
               "_size": (d.DIAMETER, F.col("monitor_diameter") > 0, ["monitor_diameter"]),
               "_job": (d.STATUS, F.col("monitor_progress").isNotNull(), ["monitor_progress", "monitor_phdt"])}
    out = alarm_report(staged, chunk_seconds).select(
        F.col("machine_code").alias(MACHINE), F.col("alarm_start").alias("timestamp_sgt"), "alarm_code", "alarm_machinestate")
    for name, (tag, holds, fields) in sources.items():
        readings = staged.filter((F.col("opctag") == tag) & holds)
        out = asof_label(out, readings, [MACHINE], "timestamp_sgt", F.struct(*rank, *fields), name, chunk_seconds)
    age = du.micros_between("_tool.timestamp_sgt", "timestamp_sgt") / 1e6
    return out.select(F.col(MACHINE).alias("machine_code"), F.col("timestamp_sgt").alias("alarm_start"), "alarm_code",
                      "alarm_machinestate", "_tool.monitor_toolno", "_tool.monitor_nu", age.alias("tool_age_s"),
                      "_size.monitor_diameter", "_job.monitor_progress", "_job.monitor_phdt")


def tool_mountings(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """One row per tool mounting: when it was mounted and replaced, and its hits.

    A mounting begins when the tool number changes or the hit counter falls, so within one
    the counter never falls and its extremes are its first and last value.
    """
    tools = staged.filter((F.col("opctag") == d.TOOLS) & (F.col("monitor_nu") > 0) &
                          F.col("monitor_toolno").isNotNull()) \
        .select(MACHINE, *UTC_ORDER, "monitor_toolno", "monitor_nu")
    seq = machine_sequence(UTC_ORDER, "timestamp_utc", chunk_seconds)
    t = seq.neighbours(tools, prev={"_tool": "monitor_toolno", "_nu": "monitor_nu"})
    begins = (F.col("_tool").isNull() | (F.col("_tool") != F.col("monitor_toolno")) |
              (F.col("monitor_nu") < F.col("_nu")))
    t = seq.finish(seq.running(t.withColumn("_begins", begins.cast("long")), "mounting_no",
                               "_begins", "sum"))
    mountings = t.groupBy(MACHINE, "mounting_no").agg(
        F.max("monitor_toolno").alias("monitor_toolno"),
        F.min("timestamp_utc").alias("mounted_utc"), F.max("timestamp_utc").alias("last_utc"),
        F.max("monitor_nu").alias("last_nu"),
        (F.max("monitor_nu") - F.min("monitor_nu")).alias("hits"))
    order = machine_sequence(["mounted_utc", "mounting_no"], "mounted_utc", chunk_seconds)
    return order.finish(order.neighbours(mountings, next={"removed_utc": "mounted_utc"}))


def tool_life_report(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """Tool mountings with the latest diameter reported while the tool was mounted."""
    mountings = tool_mountings(staged, chunk_seconds)
    diameters = staged.filter((F.col("opctag") == d.DIAMETER) & (F.col("monitor_diameter") > 0)) \
        .select(MACHINE, "timestamp_utc", "monitor_diameter")
    starts = mountings.select(MACHINE, F.col("mounted_utc").alias("timestamp_utc"), "mounting_no")
    labelled = asof_label(diameters, starts, [MACHINE], "timestamp_utc", F.col("mounting_no"),
                          "_no", chunk_seconds)
    latest = labelled.filter(F.col("_no").isNotNull()).groupBy(F.col(MACHINE).alias("_m"), "_no").agg(
        F.max(F.struct("timestamp_utc", "monitor_diameter")).alias("_d"))
    same = F.col(MACHINE).eqNullSafe(F.col("_m")) & (F.col("mounting_no") == F.col("_no"))
    return mountings.join(latest, same, "left").select(
        MACHINE, "mounting_no", "monitor_toolno", "mounted_utc", "last_utc", "removed_utc",
        "last_nu", "hits", F.col("_d.monitor_diameter").alias("monitor_diameter"))


def forecast_backtest(staged: DataFrame, chunk_seconds: int) -> DataFrame:
    """Error of the completion forecast per machine and tenth of progress.

    Every reading of a running job forecasts its end; the error is that forecast less the
    first reading at 100 percent of the same cycle, in seconds.  Jobs that never reached
    100 percent are left out.
    """
    progress = staged.filter((F.col("opctag") == d.STATUS) & F.col("monitor_progress").isNotNull()) \
        .select(MACHINE, *UTC_ORDER, "monitor_progress", "monitor_elapsed", "monitor_phdt")
    p, time = F.col("monitor_progress"), F.col("timestamp_utc")
    numbered = assign_cycles(progress, chunk_seconds).filter(F.col("production_cycle_id") > 0) \
        .withColumn("_key", F.coalesce(F.col(MACHINE), F.lit("none")))
    finishes = numbered.filter(p >= 100).groupBy("_key", "production_cycle_id").agg(F.min(time).alias("_finish"))
    numbered = numbered.join(finishes, ["_key", "production_cycle_id"])
    error = du.micros_between("_finish", time) + forecast_columns()["remaining_seconds"].cast("long") * 1_000_000
    forecasts = numbered.filter(p.between(1, 99) & F.col("monitor_elapsed").isNotNull() &
                                (time < F.col("_finish")))
    return (forecasts.select(MACHINE, F.floor(p / 10).cast("int").alias("progress_band"),
                             error.alias("_error"))
            .groupBy(MACHINE, "progress_band")
            .agg(F.count(F.lit(1)).alias("n_forecasts"), (F.avg("_error") / 1e6).alias("mean_error_s"),
                 (F.avg(F.abs("_error")) / 1e6).alias("mean_abs_error_s")))


def machine_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_reliability(*staged_for(spark, data_dir, d.STATUS))


def joint_stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines of one hall that stood stopped at the same time, to spot shared causes."""
    shared_dir(spark)
    return joint_stops(stops(*staged_for(spark, data_dir, d.STATUS)), read_table(spark, data_dir, "machine_roster"))


def program_changeovers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_changeovers(*staged_for(spark, data_dir, d.STATUS))


def alarm_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_context(*staged_for(spark, data_dir, d.STATUS, d.TOOLS, d.ERROR, d.DIAMETER))


def tool_life_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tool_life_report(*staged_for(spark, data_dir, d.TOOLS, d.DIAMETER))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_backtest(*staged_for(spark, data_dir, d.STATUS))


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

# Runs are numbered by counting the readings of other modes before them.
MACHINE_RELIABILITY_SQL = f"""
WITH m AS (SELECT monitor_machineno, timestamp_sgt AS t, machine_mode,
                  machine_mode IN ('MOSTOP', 'MOALAM') AS stop,
                  row_number() OVER w AS rn, lead(timestamp_sgt) OVER w AS nxt
           FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Status' AND machine_mode IS NOT NULL
           WINDOW w AS (PARTITION BY monitor_machineno ORDER BY timestamp_sgt, timestamp_utc, value)),
g AS (SELECT *, count(*) FILTER (WHERE NOT stop) OVER (PARTITION BY monitor_machineno ORDER BY rn) AS run FROM m),
others AS (SELECT monitor_machineno, run, t FROM g WHERE NOT stop),
runs AS (SELECT g.monitor_machineno, g.run, min(g.t) AS s, min(o.t) AS e
         FROM g JOIN others o ON o.monitor_machineno IS NOT DISTINCT FROM g.monitor_machineno AND o.run = g.run + 1
         WHERE g.stop GROUP BY 1, 2),
stops AS (SELECT monitor_machineno, count(*) AS n, sum(date_diff('microsecond', s, e)) / 1e6 AS secs
          FROM runs GROUP BY 1),
work AS (SELECT monitor_machineno,
                coalesce(sum(date_diff('microsecond', t, nxt)) FILTER (WHERE machine_mode = 'MOWORK'), 0) / 1e6 AS secs
         FROM m GROUP BY 1)
SELECT w.monitor_machineno, coalesce(n, 0) AS n_stops, coalesce(s.secs, 0.0) AS stopped_s, w.secs AS working_s,
       s.secs / n AS mean_recovery_s, CASE WHEN n > 0 THEN w.secs / n END AS mean_between_stops_s
FROM work w LEFT JOIN stops s ON s.monitor_machineno IS NOT DISTINCT FROM w.monitor_machineno
"""

# Every pair of stops of two machines of a hall is compared.
JOINT_STOPS_SQL = MACHINE_RELIABILITY_SQL[:MACHINE_RELIABILITY_SQL.index("stops AS")] + """
h AS (SELECT hall, machine_code AS m, s, e FROM runs JOIN machine_roster ON machine_code = monitor_machineno)
SELECT a.hall, a.m AS machine_a, b.m AS machine_b, count(*) AS n_joint_stops,
       sum(date_diff('microsecond', greatest(a.s, b.s), least(a.e, b.e))) / 1e6 AS joint_s,
       min(greatest(a.s, b.s)) AS first_joint_sgt
FROM h a JOIN h b ON a.hall = b.hall AND a.m < b.m AND a.s < b.e AND b.s < a.e AND a.s < a.e AND b.s < b.e
GROUP BY 1, 2, 3
"""

PROGRAM_CHANGEOVERS_SQL = f"""
SELECT monitor_machineno, p AS from_program, monitor_program AS to_program, t AS last_work_sgt, timestamp_sgt AS first_work_sgt,
       date_diff('microsecond', t, timestamp_sgt) / 1e6 AS changeover_s
FROM (SELECT *, lag(monitor_program) OVER w AS p, lag(timestamp_sgt) OVER w AS t FROM ({STAGED_READINGS_SQL}) s
      WHERE opctag = 'Status' AND machine_mode = 'MOWORK' AND monitor_program IS NOT NULL
      WINDOW w AS (PARTITION BY monitor_machineno ORDER BY timestamp_sgt, timestamp_utc, value)) r
WHERE p <> monitor_program
"""

# The latest reading is found for each segment by an inequality join and a maximum.
ALARM_CONTEXT_SQL = f"""
WITH st AS MATERIALIZED (SELECT * FROM ({STAGED_READINGS_SQL}) s),
a AS (SELECT *, row_number() OVER () AS id FROM ({ALARM_REPORT_SQL}) r),
j AS (SELECT id, opctag, arg_max(st, (timestamp_sgt, timestamp_utc, value)) AS x
      FROM a JOIN st ON st.monitor_machineno IS NOT DISTINCT FROM a.machine_code AND timestamp_sgt <= alarm_start
      WHERE (opctag = 'Tools' AND monitor_toolno IS NOT NULL) OR (opctag = 'Diameter' AND monitor_diameter > 0)
         OR (opctag = 'Status' AND monitor_progress IS NOT NULL)
      GROUP BY 1, 2)
SELECT machine_code, alarm_start, alarm_code, alarm_machinestate, t.x.monitor_toolno, t.x.monitor_nu,
       date_diff('microsecond', t.x.timestamp_sgt, alarm_start) / 1e6 AS tool_age_s, d.x.monitor_diameter,
       s.x.monitor_progress, s.x.monitor_phdt
FROM a LEFT JOIN j t ON t.id = a.id AND t.opctag = 'Tools' LEFT JOIN j d ON d.id = a.id AND d.opctag = 'Diameter'
LEFT JOIN j s ON s.id = a.id AND s.opctag = 'Status'
"""

TOOL_LIFE_REPORT_SQL = f"""
WITH st AS MATERIALIZED (SELECT * FROM ({STAGED_READINGS_SQL}) s WHERE opctag IN ('Tools', 'Diameter')),
t AS (SELECT *, row_number() OVER w AS rn, lag(monitor_toolno) OVER w AS pt, lag(monitor_nu) OVER w AS pn
      FROM st WHERE opctag = 'Tools' AND monitor_nu > 0 AND monitor_toolno IS NOT NULL
      WINDOW w AS (PARTITION BY monitor_machineno ORDER BY timestamp_utc, value)),
n AS (SELECT *, count(*) FILTER (WHERE pt IS NULL OR pt <> monitor_toolno OR monitor_nu < pn)
                OVER (PARTITION BY monitor_machineno ORDER BY rn) AS no FROM t),
g AS (SELECT monitor_machineno, no, arg_min(monitor_toolno, rn) AS tool, min(timestamp_utc) AS a,
             max(timestamp_utc) AS b, arg_max(monitor_nu, rn) AS last_nu, arg_min(monitor_nu, rn) AS first_nu
      FROM n GROUP BY 1, 2),
r AS (SELECT *, lead(a) OVER (PARTITION BY monitor_machineno ORDER BY no) AS removed FROM g)
SELECT monitor_machineno, no AS mounting_no, tool AS monitor_toolno, a AS mounted_utc, b AS last_utc,
       removed AS removed_utc, last_nu, last_nu - first_nu AS hits,
       (SELECT max(x) FROM (SELECT monitor_diameter AS x, rank() OVER (ORDER BY timestamp_utc DESC) AS k FROM st
          WHERE opctag = 'Diameter' AND monitor_diameter > 0 AND timestamp_utc >= a
            AND (removed IS NULL OR timestamp_utc < removed)
            AND st.monitor_machineno IS NOT DISTINCT FROM r.monitor_machineno) q WHERE k = 1) AS monitor_diameter
FROM r
"""

FORECAST_BACKTEST_SQL = f"""
WITH g AS ({PROGRESS_NUMBERED_SQL}),
f AS (SELECT monitor_machineno, cid, min(timestamp_utc) AS finish FROM g
      WHERE cid > 0 AND monitor_progress >= 100 GROUP BY 1, 2),
e AS (SELECT g.monitor_machineno, monitor_progress // 10 AS band,
             date_diff('microsecond', finish, timestamp_utc)
               + (100 * monitor_elapsed // monitor_progress - monitor_elapsed)::BIGINT * 1000000 AS err
      FROM g JOIN f ON g.monitor_machineno IS NOT DISTINCT FROM f.monitor_machineno AND g.cid = f.cid
      WHERE timestamp_utc < finish AND monitor_progress BETWEEN 1 AND 99 AND monitor_elapsed IS NOT NULL)
SELECT monitor_machineno, CAST(band AS INTEGER) AS progress_band, count(*) AS n_forecasts,
       avg(err) / 1e6 AS mean_error_s, avg(abs(err)) / 1e6 AS mean_abs_error_s
FROM e GROUP BY 1, 2
"""
