"""Current state per machine: latest Status reading, latest coded alarm at or
before it, live status, completion forecast and the fleet snapshot.

"Latest" is a plain aggregate (max of a struct led by the ordering fields),
so Spark combines map-side and a busy machine costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.operators.asof import latest_before_anchor
from spindlewise.plans.alarms import STOPPING_MODES, WAITING_MODES, WORKING_MODE, alarm_code_text
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, local_now
from spindlewise.plans.staging import STAGED_READINGS_SQL, staged_readings
from spindlewise.sources.tables import read_table, tag_log

STATUS_LABELS = {1: "Stopping", 2: "Working", 6: "Waiting"}


def latest_status(staged: DataFrame) -> DataFrame:
    """Per machine, the Status reading with the greatest (local, UTC, payload) time."""
    s = staged.filter(F.col("opctag") == d.STATUS)
    latest = F.max(F.struct("timestamp_sgt", "timestamp_utc", "value", "machine_mode",
                            "monitor_elapsed", "monitor_phdt", "monitor_progress",
                            "monitor_spindle", "monitor_program", "statuserrorcode",
                            "machinestate")).alias("s")
    return s.groupBy(MACHINE).agg(latest).select(MACHINE, "s.*")


def latest_alarm(staged: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per machine, the latest coded alarm no later than its anchor time."""
    alarms = staged.filter((F.col("opctag") == d.ERROR) & F.col("alarm_alarmcode").isNotNull())
    a = anchors.select(MACHINE, F.col("timestamp_sgt").alias("status_sgt"))
    ranked = F.struct("timestamp_sgt", "timestamp_utc", "value", "alarm_alarmcode", "alarm_content")
    best = latest_before_anchor(alarms, a, [MACHINE], "timestamp_sgt", "status_sgt", ranked, "a")
    return best.select(
        MACHINE, "status_sgt", F.col("a.timestamp_sgt").alias("alarm_start_sgt"),
        alarm_code_text(F.col("a.alarm_alarmcode")).alias("alarm_code"),
        F.col("a.alarm_content").alias("alarm_msg"))


def latest_alarm_per_machine(staged: DataFrame) -> DataFrame:
    return latest_alarm(staged, latest_status(staged))


def live_status_code(mode, elapsed, progress, alarm_code) -> F.Column:
    """First rule that holds: working, stopped or waiting on an alarm, progressing."""
    m, e, p, a = (F.col(x) if isinstance(x, str) else x for x in (mode, elapsed, progress, alarm_code))
    return (F.when((m == WORKING_MODE) & (e > 0), F.lit(2))
            .when(a.isNotNull() & m.isin(*STOPPING_MODES), F.lit(1))
            .when(a.isNotNull() & m.isin(*WAITING_MODES), F.lit(6))
            .when(p >= 1, F.lit(2))
            .when((p.isNull() | (p == 0)) & (e > 0), F.lit(2))
            .cast("int"))


def status_label(code) -> F.Column:
    c = F.col(code) if isinstance(code, str) else code
    out = F.lit(None).cast("string")
    expr = None
    for k, label in STATUS_LABELS.items():
        expr = (F.when(c == k, label) if expr is None else expr.when(c == k, label))
    return expr.otherwise(out)


def _per_roster(staged: DataFrame, roster: DataFrame) -> DataFrame:
    status = latest_status(staged)
    alarm = latest_alarm(staged, status).drop("status_sgt")
    r = roster.select("machine_code")
    out = r.join(status, r["machine_code"] == status[MACHINE], "left").drop(MACHINE)
    return out.join(alarm, out["machine_code"] == alarm[MACHINE], "left").drop(MACHINE)


def live_status(staged: DataFrame, roster: DataFrame) -> DataFrame:
    j = _per_roster(staged, roster)
    code = live_status_code("machine_mode", "monitor_elapsed", "monitor_progress", "alarm_code")
    return j.select("machine_code", F.col("timestamp_sgt").alias("status_sgt"), "machine_mode",
                    code.alias("monitor_status")) \
        .withColumn("monitor_status_desc", status_label("monitor_status"))


def forecast_columns(t="timestamp_sgt", e="monitor_elapsed", h="monitor_phdt",
                     p="monitor_progress") -> dict:
    """Start, remaining hits, total and remaining seconds and end of the running job."""
    t, e, h, p = F.col(t), F.col(e), F.col(h), F.col(p)
    start = du.add_seconds(t, -e)
    remain = F.when(p > 0, F.floor(h.cast("double") * (100 - p) / p)).cast("int")
    # 100 * e divided by p as integers, truncated toward zero
    total = F.when(p != 0, (F.abs(e.cast("long") * 100) / F.abs(p.cast("long")))
                   .cast("long") * F.signum(e * p).cast("long")).cast("int")
    remaining = (total - e).cast("int")
    end = F.when(p >= 100, du.add_seconds(start, e))
    return {"monitor_start": start, "monitor_remain": remain, "total_time": total,
            "remaining_seconds": remaining, "end_time": end,
            "elapsed_time": du.clock_text(e), "remaining_time": du.clock_text(remaining)}


def completion_forecast(staged: DataFrame, roster: DataFrame) -> DataFrame:
    j = _per_roster(staged, roster)
    f = forecast_columns()
    return j.select("machine_code", *[c.alias(n) for n, c in f.items()])


def latest_diameter(staged: DataFrame) -> DataFrame:
    s = staged.filter((F.col("opctag") == d.DIAMETER) & (F.col("monitor_diameter") > 0))
    best = F.max(F.struct("timestamp_sgt", "timestamp_utc", "value", "monitor_diameter"))
    return s.groupBy(MACHINE).agg(best.alias("x")).select(
        MACHINE, F.col("x.monitor_diameter").alias("latest_diameter"))


def fleet_snapshot(staged: DataFrame, roster: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per roster machine with status, alarm, diameter, forecast and ages."""
    j = _per_roster(staged, roster)
    dia = latest_diameter(staged)
    j = j.join(dia, j["machine_code"] == dia[MACHINE], "left").drop(MACHINE)
    f = forecast_columns()
    now = local_now(as_of)
    code = live_status_code("machine_mode", "monitor_elapsed", "monitor_progress", "alarm_code")
    null_int = F.lit(None).cast("int")
    end_age = F.when(F.col("end_time").isNotNull(),
                     F.timestamp_diff("MICROSECOND", F.col("end_time"), now) / 1e6)
    return (j.withColumns(f).select(
        F.substring("machine_code", 1, 20).alias("monitor_machineno"),
        F.col("timestamp_sgt").alias("monitor_timelog"),
        F.lit(None).cast("string").alias("monitor_type"),
        code.alias("monitor_status"),
        F.substring("monitor_spindle", 1, 6).alias("monitor_spindle"),
        null_int.alias("monitor_sp"), null_int.alias("monitor_mode"),
        F.substring("monitor_program", 1, 256).alias("monitor_program"),
        "monitor_start", "monitor_elapsed", "monitor_progress", "monitor_phdt",
        F.col("latest_diameter").cast("float").alias("monitor_diameter"),
        "monitor_remain",
        F.col("alarm_code").alias("monitor_alarmcode"),
        null_int.alias("monitor_ps"), null_int.alias("monitor_sr"), null_int.alias("monitor_pr"),
        "elapsed_time", "total_time", "remaining_seconds", "remaining_time",
        (now - F.col("alarm_start_sgt")).alias("alarm_elapsed_time"),
        "end_time",
        (now - F.col("end_time")).alias("elapsed_end_time"),
        end_age.cast("double").alias("elapsed_end_time_seconds"),
        status_label(code).alias("monitor_status_desc"),
        F.col("machinestate").cast("int").alias("machine_status"),
        "statuserrorcode",
        F.col("machine_mode").alias("machine_mode_dbg"),
    ))


def _staged_status_errors(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    return staged_readings(tag_log(spark, data_dir), tags)


def latest_alarm_per_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_alarm_per_machine(_staged_status_errors(spark, data_dir, d.STATUS, d.ERROR))


def live_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_status(_staged_status_errors(spark, data_dir, d.STATUS, d.ERROR),
                       read_table(spark, data_dir, "machine_roster"))


def completion_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion_forecast(_staged_status_errors(spark, data_dir, d.STATUS, d.ERROR),
                               read_table(spark, data_dir, "machine_roster"))


def fleet_snapshot_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    staged = _staged_status_errors(spark, data_dir, d.STATUS, d.ERROR, d.DIAMETER)
    return fleet_snapshot(staged, read_table(spark, data_dir, "machine_roster"), as_of)


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

_LATEST_SQL = f"""
st AS ({STAGED_READINGS_SQL}),
ls AS (SELECT * FROM (
         SELECT *, row_number() OVER (PARTITION BY monitor_machineno
                                      ORDER BY timestamp_sgt DESC, timestamp_utc DESC, value DESC NULLS LAST) AS rn
         FROM st WHERE opctag = 'Status') x WHERE rn = 1),
la AS (SELECT * FROM (
         SELECT ls.monitor_machineno, ls.timestamp_sgt AS status_sgt, e.timestamp_sgt AS alarm_start_sgt,
                substr(CAST(e.alarm_alarmcode AS VARCHAR), 1, 6) AS alarm_code, e.alarm_content AS alarm_msg,
                row_number() OVER (PARTITION BY ls.monitor_machineno
                                   ORDER BY e.timestamp_sgt DESC, e.timestamp_utc DESC, e.value DESC) AS rn
         FROM ls JOIN st e ON e.opctag = 'Error' AND e.alarm_alarmcode IS NOT NULL
          AND e.monitor_machineno IS NOT DISTINCT FROM ls.monitor_machineno
          AND e.timestamp_sgt <= ls.timestamp_sgt) y WHERE rn = 1)
"""

LATEST_ALARM_PER_MACHINE_SQL = f"""
WITH {_LATEST_SQL}
SELECT monitor_machineno, status_sgt, alarm_start_sgt, alarm_code, alarm_msg FROM la
"""

_STATUS_CODE_SQL = """
CAST(CASE WHEN ls.machine_mode = 'MOWORK' AND ls.monitor_elapsed > 0 THEN 2
          WHEN la.alarm_code IS NOT NULL AND ls.machine_mode IN ('MOSTOP', 'MOALAM') THEN 1
          WHEN la.alarm_code IS NOT NULL AND ls.machine_mode IN ('MOWAIT', 'MOIDLE') THEN 6
          WHEN ls.monitor_progress >= 1 THEN 2
          WHEN (ls.monitor_progress IS NULL OR ls.monitor_progress = 0) AND ls.monitor_elapsed > 0 THEN 2
     END AS INTEGER)"""

LIVE_STATUS_SQL = f"""
WITH {_LATEST_SQL},
j AS (SELECT r.machine_code, ls.timestamp_sgt AS status_sgt, ls.machine_mode, {_STATUS_CODE_SQL} AS monitor_status
      FROM machine_roster r LEFT JOIN ls ON ls.monitor_machineno = r.machine_code
      LEFT JOIN la ON la.monitor_machineno = r.machine_code)
SELECT *, CASE monitor_status WHEN 1 THEN 'Stopping' WHEN 2 THEN 'Working' WHEN 6 THEN 'Waiting' END
            AS monitor_status_desc
FROM j
"""

_CLOCK_SQL = ("CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
              "printf('%02d:%02d:%02d', abs({x}) // 3600, (abs({x}) % 3600) // 60, abs({x}) % 60) END")

COMPLETION_FORECAST_SQL = f"""
WITH {_LATEST_SQL},
f AS (SELECT r.machine_code, ls.timestamp_sgt AS t, ls.monitor_elapsed AS e, ls.monitor_phdt AS h,
             ls.monitor_progress AS p
      FROM machine_roster r LEFT JOIN ls ON ls.monitor_machineno = r.machine_code),
g AS (SELECT *, t - to_seconds(e) AS monitor_start,
             CASE WHEN p <> 0 THEN CAST(trunc(100.0 * e / p) AS INTEGER) END AS total_time FROM f)
SELECT machine_code, monitor_start,
       CASE WHEN p > 0 THEN CAST(floor(CAST(h AS DOUBLE) * (100 - p) / p) AS INTEGER) END AS monitor_remain,
       total_time, CAST(total_time - e AS INTEGER) AS remaining_seconds,
       CASE WHEN p >= 100 THEN monitor_start + to_seconds(e) END AS end_time,
       {_CLOCK_SQL.format(x="e")} AS elapsed_time,
       {_CLOCK_SQL.format(x="(total_time - e)")} AS remaining_time
FROM g
"""
