"""Analytics over the report tables: day summaries, program performance,
alarm pareto, derived measures, status timeline and approximate statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.functions.keys import safe_add, safe_divide
from spindlewise.operators.asof import asof_label
from spindlewise.operators.series import date_spine
from spindlewise.plans.alarms import ALARM_REPORT_SQL, alarm_report, mode_readings
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, SGT_ORDER
from spindlewise.plans.cycles import counter_deltas, production_cycles, staged_for
from spindlewise.plans.production import PRODUCTION_REPORT_SQL, production_report, production_report_job
from spindlewise.plans.staging import STAGED_READINGS_SQL, decode_errors, decode_status
from spindlewise.plans.utilization import UTILIZATION_REPORT_SQL, utilization_report
from spindlewise.sources.tables import read_table, tag_log

# Span of the history covered by the status timeline (local time, end excluded).
TIMELINE_START, TIMELINE_END = "2025-02-01 00:00:00", "2025-03-01 00:00:00"
TIMELINE_STEP_MINUTES = 30


def machine_day_summary(util: DataFrame, prod: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per machine and day: utilization, cycles and downtime, 0 where a source has no row.

    Each source is aggregated to (machine, day) and the three are stacked and
    summed, so no outer join is needed.
    """
    measures = ["working_s", "waiting_s", "stopping_s", "poweron_s", "slot_hits",
                "cycles_started", "cycles_closed", "cycle_hits", "downtime_segments",
                "alarm_stopping_s"]

    def part(df, machine, day, aggs):
        g = df.groupBy(F.col(machine).alias("machine_code"), F.col(day).alias("day")).agg(*aggs)
        missing = {m: F.lit(0).cast("long") for m in measures if m not in g.columns}
        return g.withColumns(missing).select("machine_code", "day", *measures)

    u = part(util, "utilization_machineno", "utilization_day", [
        F.sum("utilization_working").cast("long").alias("working_s"),
        F.sum("utilization_waiting").cast("long").alias("waiting_s"),
        F.sum("utilization_stopping").cast("long").alias("stopping_s"),
        F.sum("utilization_poweron").cast("long").alias("poweron_s"),
        F.sum("utilization_hitscount").cast("long").alias("slot_hits")])
    p = part(prod, "production_machineno", "production_day", [
        F.count(F.lit(1)).alias("cycles_started"),
        F.count("production_endtime").alias("cycles_closed"),
        F.sum("production_hitscount").cast("long").alias("cycle_hits")])
    a = part(alarms, "machine_code", "alarm_day", [
        F.count(F.lit(1)).alias("downtime_segments"),
        F.sum("alarm_stoppingtime").cast("long").alias("alarm_stopping_s")])
    return (u.unionByName(p).unionByName(a).groupBy("machine_code", "day")
            .agg(*[F.sum(m).cast("long").alias(m) for m in measures]))


def hourly_fleet_utilization(util: DataFrame) -> DataFrame:
    """Fleet-wide utilization per local day and hour, summed over machines and slots.

    Adds the number of machines reporting and the working share of powered-on time.
    """
    hour = F.substring("utilization_time", 1, 2).cast("int")
    g = util.groupBy(F.col("utilization_day").alias("day"), hour.alias("hour")).agg(
        F.count_distinct("utilization_machineno").alias("n_machines"),
        F.sum("utilization_working").cast("long").alias("working_s"),
        F.sum("utilization_waiting").cast("long").alias("waiting_s"),
        F.sum("utilization_stopping").cast("long").alias("stopping_s"),
        F.sum("utilization_poweron").cast("long").alias("poweron_s"),
        F.sum("utilization_hitscount").cast("long").alias("hits"))
    return g.withColumn("working_share", F.when(F.col("poweron_s") > 0,
                                                F.col("working_s") / F.col("poweron_s"))
                        .cast("double"))


def program_performance(prod: DataFrame) -> DataFrame:
    finished = prod.filter(F.col("production_endtime").isNotNull())
    dur = du.rounded_seconds("production_starttime", "production_endtime")
    return finished.groupBy("production_machineno", "production_progname").agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.sum("production_hitscount").cast("long").alias("total_hits"),
        F.avg(dur).cast("double").alias("mean_duration_s"),
        F.avg("production_processtime").cast("double").alias("mean_process_s"),
        F.sum("production_stoppingtime").cast("long").alias("total_stopping_s"))


def alarm_code_pareto(alarms: DataFrame) -> DataFrame:
    """Alarm codes ranked by downtime segments with their share of all stopping.

    The fleet total is one scalar aggregate.  The ranking sorts the per-code
    rows, whose number is bounded by the six-character code space.
    """
    g = alarms.groupBy("alarm_code").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_distinct("machine_code").alias("n_machines"),
        F.sum("alarm_stoppingtime").cast("long").alias("stopping_s"),
        F.sum("alarm_waitingtime").cast("long").alias("waiting_s"))
    total = alarms.agg(F.sum("alarm_stoppingtime").cast("long")).first()[0] or 0
    rank = F.row_number().over(Window.orderBy(F.desc("n_segments"), F.asc("alarm_code")))
    share = (F.col("stopping_s") / F.lit(total)).cast("double") if total else \
        F.lit(None).cast("double")
    return g.select("alarm_code", "n_segments", "n_machines", "stopping_s", "waiting_s",
                    share.alias("stopping_share"), rank.cast("int").alias("rank_no"))


def production_calendar(report: DataFrame, roster: DataFrame) -> DataFrame:
    """Production of every machine of the roster per calendar week, month and quarter.

    Periods run without gaps from the report's first day to its last; one without production
    has zeros.
    """
    days = report.agg(F.min("production_day").alias("first"), F.max("production_day").alias("last")).first()
    spark, parts = report.sparkSession, ["week", "month", "quarter"]
    spines = [spark.createDataFrame([], "period_type string, period_start date")]
    if days["first"]:
        for part in parts:
            edges = spark.range(1).select(
                F.date_trunc(part, F.lit(days["first"])).cast("date").cast("string"),
                F.timestamp_add(part.upper(), F.lit(1), F.date_trunc(part, F.lit(days["last"]))).cast("date").cast("string")).first()
            spines.append(date_spine(spark, part, *edges).select(F.lit(part), f"date_{part}"))
    periods = reduce(DataFrame.union, spines).agg(F.collect_list(F.struct("*")).alias("periods"))
    in_period = F.explode(F.array(*[F.struct(
        F.lit(part).alias("period_type"), F.trunc("production_day", part).alias("period_start")) for part in parts]))
    sums = report.select("*", in_period.alias("p")).groupBy(
        F.col("production_machineno").alias("machine_code"), "p.period_type", "p.period_start").agg(
        F.count(F.lit(1)).alias("cycles"), F.count_distinct("production_day").alias("production_days"),
        F.sum("production_hitscount").alias("hits"), F.sum("production_processtime").alias("process_s"))
    grid = roster.select("machine_code", F.explode(periods.scalar()).alias("p")).select("machine_code", "p.*")
    return grid.join(sums, ["machine_code", "period_type", "period_start"], "left").na.fill(0)


def safe_production_measures(prod: DataFrame) -> DataFrame:
    return prod.select(
        "production_machineno", "production_starttime", "production_progname",
        safe_add("production_waitiingtime", "production_stoppingtime").cast("long")
        .alias("downtime_s"),
        safe_divide("production_hitscount", "production_processtime").alias("hits_per_process_s"))


def fleet_status_timeline(staged: DataFrame, chunk_seconds: int, start: str = TIMELINE_START,
                          end: str = TIMELINE_END,
                          step_minutes: int = TIMELINE_STEP_MINUTES) -> DataFrame:
    """Mode in force (and since when) per machine at each half-hour boundary."""
    modes = mode_readings(staged)
    machines = modes.select(MACHINE).distinct()
    bounds = F.sequence(F.lit(start).cast("timestamp_ntz"),
                        F.timestamp_add("MICROSECOND", F.lit(-1), F.lit(end).cast("timestamp_ntz")),
                        F.expr(f"INTERVAL {step_minutes} MINUTES"))
    grid = machines.withColumn("timestamp_sgt", F.explode(bounds))
    ranked = F.struct(*SGT_ORDER[:3], "machine_mode")
    out = asof_label(grid, modes, [MACHINE], "timestamp_sgt", ranked, "_m", chunk_seconds)
    return out.select(MACHINE, F.col("timestamp_sgt").alias("boundary_sgt"),
                      F.col("_m.machine_mode").alias("machine_mode"),
                      F.col("_m.timestamp_sgt").alias("mode_since"))


def approx_distinct_programs(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = decode_status(raw).filter(F.col("monitor_program").isNotNull())
    return s.groupBy(d.machine_code("machine_no").alias(MACHINE),
                     F.to_date("timestamp_sgt").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("monitor_program", rsd).cast("long").alias("approx_programs"))


def approx_cycle_duration_quantiles(cycles: DataFrame, accuracy: int = 10000) -> DataFrame:
    c = cycles.filter(F.col("cycle_duration_s").isNotNull())
    q = F.percentile_approx("cycle_duration_s", [0.5, 0.95], accuracy)
    return c.groupBy(MACHINE).agg(F.count(F.lit(1)).alias("n_cycles"), q.alias("_q")).select(
        MACHINE, "n_cycles", F.col("_q")[0].cast("int").alias("p50_s"),
        F.col("_q")[1].cast("int").alias("p95_s"))


def frequent_alarm_codes(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Alarm codes making up at least `min_share` of coded Error readings.

    Counts are combined map-side per code; the threshold is a share of the
    total number of coded readings, computed first as one scalar.
    """
    e = decode_errors(raw).filter(F.col("alarm_alarmcode").isNotNull())
    counts = e.groupBy("alarm_alarmcode").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(min_share * total)) \
        .select("alarm_alarmcode", "est_count")


# ---- jobs ----------------------------------------------------------------------

def _reports(spark, data_dir, as_of=DEFAULT_AS_OF):
    staged, width = staged_for(spark, data_dir, d.STATUS, d.TOOLS, d.ERROR)
    cycles = production_cycles(staged, width)
    deltas = counter_deltas(staged, width)
    alarms = alarm_report(staged, width)
    prod = production_report(cycles, deltas, alarms, width)
    return staged, width, cycles, alarms, prod


def machine_day_summary_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    staged, width, _, alarms, prod = _reports(spark, data_dir, as_of)
    return machine_day_summary(utilization_report(staged, as_of, width), prod, alarms)


def hourly_fleet_utilization_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    staged, width = staged_for(spark, data_dir, d.STATUS, d.TOOLS)
    return hourly_fleet_utilization(utilization_report(staged, as_of, width))


def program_performance_job(spark, data_dir):
    return program_performance(_reports(spark, data_dir)[4])


def alarm_code_pareto_job(spark, data_dir):
    staged, width = staged_for(spark, data_dir, d.STATUS, d.ERROR)
    return alarm_code_pareto(alarm_report(staged, width))


def production_calendar_job(spark, data_dir):
    return production_calendar(production_report_job(spark, data_dir), read_table(spark, data_dir, "machine_roster"))


def safe_production_measures_job(spark, data_dir):
    return safe_production_measures(_reports(spark, data_dir)[4])


def fleet_status_timeline_job(spark, data_dir):
    staged, width = staged_for(spark, data_dir, d.STATUS)
    return fleet_status_timeline(staged, width)


def approx_distinct_programs_job(spark, data_dir):
    return approx_distinct_programs(tag_log(spark, data_dir))


def approx_cycle_duration_quantiles_job(spark, data_dir):
    staged, width = staged_for(spark, data_dir, d.STATUS)
    return approx_cycle_duration_quantiles(production_cycles(staged, width))


def approx_alarm_code_frequencies_job(spark, data_dir):
    return frequent_alarm_codes(tag_log(spark, data_dir))



# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

PRODUCTION_CALENDAR_SQL = f"""
WITH r AS ({PRODUCTION_REPORT_SQL}),
k AS (SELECT unnest(['week', 'month', 'quarter']) AS period_type),
p AS (SELECT DISTINCT period_type, CAST(date_trunc(period_type, CAST(d AS DATE)) AS DATE) AS period_start
      FROM k, (SELECT unnest(generate_series(min(production_day), max(production_day), INTERVAL 1 DAY)) AS d FROM r) x)
SELECT machine_code, period_type, period_start, count(production_day) AS cycles,
       count(DISTINCT production_day) AS production_days, coalesce(sum(production_hitscount), 0) AS hits,
       coalesce(sum(production_processtime), 0) AS process_s
FROM machine_roster CROSS JOIN p LEFT JOIN r
  ON production_machineno = machine_code AND date_trunc(period_type, production_day) = period_start
GROUP BY 1, 2, 3
"""

PROGRAM_PERFORMANCE_SQL = f"""
SELECT production_machineno, production_progname, count(*) AS n_cycles,
       sum(production_hitscount) AS total_hits,
       avg(round(date_diff('microsecond', production_starttime, production_endtime) / 1000000.0))
         AS mean_duration_s,
       avg(production_processtime) AS mean_process_s,
       sum(production_stoppingtime) AS total_stopping_s
FROM ({PRODUCTION_REPORT_SQL}) p WHERE production_endtime IS NOT NULL GROUP BY 1, 2
"""

ALARM_CODE_PARETO_SQL = f"""
WITH g AS (SELECT alarm_code, count(*) AS n_segments, count(DISTINCT machine_code) AS n_machines,
                  sum(alarm_stoppingtime) AS stopping_s, sum(alarm_waitingtime) AS waiting_s
           FROM ({ALARM_REPORT_SQL}) a GROUP BY 1)
SELECT alarm_code, n_segments, n_machines, stopping_s, waiting_s,
       CASE WHEN sum(stopping_s) OVER () <> 0 THEN stopping_s / sum(stopping_s) OVER () END AS stopping_share,
       CAST(row_number() OVER (ORDER BY n_segments DESC, alarm_code) AS INTEGER) AS rank_no
FROM g
"""

SAFE_PRODUCTION_MEASURES_SQL = f"""
SELECT production_machineno, production_starttime, production_progname,
       CAST(coalesce(production_waitiingtime, 0) + coalesce(production_stoppingtime, 0) AS BIGINT) AS downtime_s,
       CASE WHEN production_processtime <> 0
            THEN CAST(production_hitscount AS DOUBLE) / production_processtime END AS hits_per_process_s
FROM ({PRODUCTION_REPORT_SQL}) p
"""

MACHINE_DAY_SUMMARY_SQL = f"""
WITH u AS (SELECT utilization_machineno AS machine_code, utilization_day AS day,
                  sum(utilization_working) AS working_s, sum(utilization_waiting) AS waiting_s,
                  sum(utilization_stopping) AS stopping_s, sum(utilization_poweron) AS poweron_s,
                  sum(utilization_hitscount) AS slot_hits
           FROM ({UTILIZATION_REPORT_SQL}) x GROUP BY 1, 2),
p AS (SELECT production_machineno AS machine_code, production_day AS day, count(*) AS cycles_started,
             count(production_endtime) AS cycles_closed, sum(production_hitscount) AS cycle_hits
      FROM ({PRODUCTION_REPORT_SQL}) y GROUP BY 1, 2),
a AS (SELECT machine_code, alarm_day AS day, count(*) AS downtime_segments,
             sum(alarm_stoppingtime) AS alarm_stopping_s
      FROM ({ALARM_REPORT_SQL}) z GROUP BY 1, 2),
k AS (SELECT machine_code, day FROM u UNION SELECT machine_code, day FROM p
      UNION SELECT machine_code, day FROM a)
SELECT k.machine_code, k.day,
       coalesce(u.working_s, 0) AS working_s, coalesce(u.waiting_s, 0) AS waiting_s,
       coalesce(u.stopping_s, 0) AS stopping_s, coalesce(u.poweron_s, 0) AS poweron_s,
       coalesce(u.slot_hits, 0) AS slot_hits, coalesce(p.cycles_started, 0) AS cycles_started,
       coalesce(p.cycles_closed, 0) AS cycles_closed, coalesce(p.cycle_hits, 0) AS cycle_hits,
       coalesce(a.downtime_segments, 0) AS downtime_segments,
       coalesce(a.alarm_stopping_s, 0) AS alarm_stopping_s
FROM k
LEFT JOIN u ON u.machine_code IS NOT DISTINCT FROM k.machine_code AND u.day = k.day
LEFT JOIN p ON p.machine_code IS NOT DISTINCT FROM k.machine_code AND p.day = k.day
LEFT JOIN a ON a.machine_code IS NOT DISTINCT FROM k.machine_code AND a.day = k.day
"""

FLEET_STATUS_TIMELINE_SQL = f"""
WITH m AS (SELECT * FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Status' AND machine_mode IS NOT NULL),
b AS (SELECT k.monitor_machineno, g.generate_series AS boundary_sgt
      FROM (SELECT DISTINCT monitor_machineno FROM m) k
      CROSS JOIN generate_series(TIMESTAMP '2025-02-01 00:00:00', TIMESTAMP '2025-02-28 23:30:00',
                                 INTERVAL 30 MINUTE) g),
j AS (SELECT b.monitor_machineno, b.boundary_sgt, m.machine_mode, m.timestamp_sgt AS mode_since,
             row_number() OVER (PARTITION BY b.monitor_machineno, b.boundary_sgt
                                ORDER BY m.timestamp_sgt DESC, m.timestamp_utc DESC, m.value DESC) AS rn
      FROM b LEFT JOIN m ON m.monitor_machineno IS NOT DISTINCT FROM b.monitor_machineno
                        AND m.timestamp_sgt <= b.boundary_sgt)
SELECT monitor_machineno, boundary_sgt, machine_mode, mode_since FROM j WHERE rn = 1
"""

HOURLY_FLEET_UTILIZATION_SQL = f"""
SELECT utilization_day AS day, CAST(substr(utilization_time, 1, 2) AS INTEGER) AS hour,
       count(DISTINCT utilization_machineno) AS n_machines,
       sum(utilization_working) AS working_s, sum(utilization_waiting) AS waiting_s,
       sum(utilization_stopping) AS stopping_s, sum(utilization_poweron) AS poweron_s,
       sum(utilization_hitscount) AS hits,
       CASE WHEN sum(utilization_poweron) > 0
            THEN sum(utilization_working) / sum(utilization_poweron) END AS working_share
FROM ({UTILIZATION_REPORT_SQL}) u GROUP BY 1, 2
"""
