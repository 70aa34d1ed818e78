"""Downtime segments with their alarm.

A segment starts at each change of a machine's mode into a waiting or
stopping mode and ends at the next such change, so work in between counts as
downtime.  Each segment gets the latest coded alarm at or before its start
(an alarm never expires); segments before the first alarm are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.operators.asof import asof_label
from spindlewise.plans.common import MACHINE, SGT_ORDER, machine_sequence, ordered_by
from spindlewise.plans.cycles import staged_for
from spindlewise.plans.staging import STAGED_READINGS_SQL, publish_and_read

WAITING_MODES, STOPPING_MODES = d.WAITING_MODES, d.STOPPING_MODES
WORKING_MODE = d.WORKING_MODES[0]
DOWNTIME_MODES = WAITING_MODES + STOPPING_MODES
WAITING_STATE, STOPPING_STATE = d.STATE_CODES["waiting"], d.STATE_CODES["stopping"]

ALARM_COLUMNS = [
    "alarm_day", "machine_code", "alarm_code", "alarm_msg", "alarm_start", "alarm_end",
    "alarm_waitingtime", "alarm_stoppingtime", "alarm_machinestate", "alarm_continue",
    "duration_s", "monitor_program", "prev_state",
]


def mode_readings(staged: DataFrame) -> DataFrame:
    return staged.filter((F.col("opctag") == d.STATUS) & F.col("machine_mode").isNotNull()) \
        .select(MACHINE, *SGT_ORDER, "machine_mode", "monitor_program")


def coded_alarms(staged: DataFrame) -> DataFrame:
    return staged.filter((F.col("opctag") == d.ERROR) & F.col("alarm_alarmcode").isNotNull()) \
        .select(MACHINE, "timestamp_sgt", "timestamp_utc", "value", "alarm_alarmcode",
                "alarm_content")


def downtime_segments(modes: DataFrame, chunk_seconds: int,
                      end_at: str = "next_downtime") -> DataFrame:
    """Changes into a downtime mode.

    With `end_at="next_downtime"` (the report's rule) a segment lasts until
    the next kept change, so work in between counts as downtime; with
    `end_at="any_change"` it ends at the next change of mode of any kind.
    """
    seq = machine_sequence(ordered_by(SGT_ORDER, "machine_mode"), "timestamp_sgt", chunk_seconds)
    m = seq.neighbours(modes, prev={"prev_state": "machine_mode"})
    changed = ~F.col("machine_mode").eqNullSafe(F.col("prev_state"))
    if end_at == "any_change":
        changes = seq.neighbours(m.filter(changed), next={"alarm_end": "timestamp_sgt"})
        return seq.finish(changes.filter(F.col("machine_mode").isin(*DOWNTIME_MODES)))
    if end_at != "next_downtime":
        raise ValueError("end_at must be 'next_downtime' or 'any_change'")
    kept = m.filter(F.col("machine_mode").isin(*DOWNTIME_MODES) & changed)
    kept = seq.neighbours(kept, next={"alarm_end": "timestamp_sgt"})
    return seq.finish(kept)


def alarm_code_text(code) -> F.Column:
    """Alarm code as text, cut to six characters."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c.cast("string"), 1, 6)


def alarm_report(staged: DataFrame, chunk_seconds: int, end_at: str = "next_downtime") -> DataFrame:
    segments = downtime_segments(mode_readings(staged), chunk_seconds, end_at)
    alarms = coded_alarms(staged)
    ranked = F.struct("timestamp_utc", "value", "alarm_alarmcode", "timestamp_sgt", "alarm_content")
    seg = asof_label(segments, alarms, [MACHINE], "timestamp_sgt", ranked, "_alarm",
                     chunk_seconds).filter(F.col("_alarm").isNotNull())
    start, end, mode = F.col("timestamp_sgt"), F.col("alarm_end"), F.col("machine_mode")
    dur = du.rounded_seconds(start, end)
    closed = end.isNotNull()
    waiting = mode.isin(*WAITING_MODES)
    stopping = mode.isin(*STOPPING_MODES)
    return seg.select(
        F.to_date(start).alias("alarm_day"),
        F.col(MACHINE).alias("machine_code"),
        alarm_code_text(F.col("_alarm.alarm_alarmcode")).alias("alarm_code"),
        F.col("_alarm.alarm_content").alias("alarm_msg"),
        start.alias("alarm_start"), end.alias("alarm_end"),
        F.when(waiting & closed, dur).otherwise(F.lit(0)).cast("int").alias("alarm_waitingtime"),
        F.when(stopping & closed, dur).otherwise(F.lit(0)).cast("int").alias("alarm_stoppingtime"),
        F.when(waiting, F.lit(WAITING_STATE)).when(stopping, F.lit(STOPPING_STATE))
         .cast("int").alias("alarm_machinestate"),
        F.when(closed, F.lit("F")).otherwise(F.lit("T")).alias("alarm_continue"),
        dur.alias("duration_s"),
        "monitor_program", "prev_state",
    )


def alarm_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alarm table, publish it in full and return it."""
    staged, width = staged_for(spark, data_dir, d.STATUS, d.ERROR)
    return publish_and_read(spark, alarm_report(staged, width), "alarm_report", ["alarm_day"])


# ---- DuckDB SQL stating the same results, used to cross-check the job ------------------

_SGT_ORDER_SQL = ("timestamp_sgt, timestamp_utc, value NULLS FIRST, ingested_at, "
                  "status NULLS FIRST, pointname NULLS FIRST")

# Segments with plain windows; the alarm is found by an inequality join and a top-1.
ALARM_REPORT_SQL = f"""
WITH st AS (SELECT * FROM ({STAGED_READINGS_SQL}) s),
m AS (SELECT *, lag(machine_mode) OVER (PARTITION BY monitor_machineno ORDER BY {_SGT_ORDER_SQL}) AS prev_state
      FROM st WHERE opctag = 'Status' AND machine_mode IS NOT NULL),
k AS (SELECT * FROM m WHERE machine_mode IN ('MOWAIT', 'MOIDLE', 'MOSTOP', 'MOALAM')
                        AND machine_mode IS DISTINCT FROM prev_state),
seg AS (SELECT *, lead(timestamp_sgt) OVER (PARTITION BY monitor_machineno ORDER BY {_SGT_ORDER_SQL}) AS alarm_end,
               row_number() OVER () AS seg_id FROM k),
al AS (SELECT monitor_machineno, timestamp_sgt, timestamp_utc, value, alarm_alarmcode, alarm_content
       FROM st WHERE opctag = 'Error' AND alarm_alarmcode IS NOT NULL),
j AS (SELECT seg.*, al.alarm_alarmcode AS code, al.alarm_content AS msg,
             row_number() OVER (PARTITION BY seg.seg_id ORDER BY al.timestamp_utc DESC, al.value DESC) AS rn
      FROM seg JOIN al ON seg.monitor_machineno IS NOT DISTINCT FROM al.monitor_machineno
                      AND al.timestamp_sgt <= seg.timestamp_sgt),
r AS (SELECT *, CAST(round(date_diff('microsecond', timestamp_sgt, alarm_end) / 1000000.0) AS INTEGER) AS dur
      FROM j WHERE rn = 1)
SELECT CAST(timestamp_sgt AS DATE) AS alarm_day, monitor_machineno AS machine_code,
       substr(CAST(code AS VARCHAR), 1, 6) AS alarm_code, msg AS alarm_msg,
       timestamp_sgt AS alarm_start, alarm_end,
       CAST(CASE WHEN machine_mode IN ('MOWAIT', 'MOIDLE') AND alarm_end IS NOT NULL THEN dur ELSE 0 END AS INTEGER)
         AS alarm_waitingtime,
       CAST(CASE WHEN machine_mode IN ('MOSTOP', 'MOALAM') AND alarm_end IS NOT NULL THEN dur ELSE 0 END AS INTEGER)
         AS alarm_stoppingtime,
       CAST(CASE WHEN machine_mode IN ('MOWAIT', 'MOIDLE') THEN 6 ELSE 1 END AS INTEGER) AS alarm_machinestate,
       CASE WHEN alarm_end IS NULL THEN 'T' ELSE 'F' END AS alarm_continue,
       dur AS duration_s, monitor_program, prev_state
FROM r
"""
