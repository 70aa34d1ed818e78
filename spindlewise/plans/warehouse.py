"""Reports as warehouse tables: a refresh from named tables, a star schema for dashboards and
the restatement of figures that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions.keys import safe_subtract, surrogate_key
from spindlewise.operators.reshape import latest_per_key
from spindlewise.operators.sequence import plan_chunk_seconds
from spindlewise.plans.alarms import alarm_report
from spindlewise.plans.common import DEFAULT_AS_OF, LOCAL_OFFSET_HOURS, MACHINE, chunk_seconds_for
from spindlewise.plans.cycles import counter_deltas, production_cycles
from spindlewise.plans.production import (PRODUCTION_REPORT_SQL, production_report,
                                          production_report_from_staged, production_report_job)
from spindlewise.plans.refresh import PRODUCTION_TAGS
from spindlewise.plans.snapshot import fleet_snapshot
from spindlewise.plans.staging import (STAGED_READINGS_SQL, conform_decoded, publish_and_read,
                                       staged_readings)
from spindlewise.plans.tables import CONFORM_DECODED_FEED_SQL
from spindlewise.plans.utilization import utilization_report
from spindlewise.session import output_dir
from spindlewise.sources.catalog import point_table, store_table
from spindlewise.sources.tables import read_table, table_path, tag_log

DATABASE = "spindlewise"


def warehouse_refresh(spark: SparkSession, feed_table: str, roster_table: str,
                      database: str = DATABASE, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build every report as a table of `database` from a feed whose payloads are decoded.

    Each report reads the stored tables before it.  A table keeps its old rows until the new
    ones are complete, so a refresh that stops halfway can simply run again.
    """
    def store(name: str, df: DataFrame) -> DataFrame:
        return store_table(df, f"{database}.{name}", f"{output_dir(spark)}/{database}/{name}")

    staged = store("staged_readings", conform_decoded(spark.table(feed_table), as_of))
    width = plan_chunk_seconds(staged, [MACHINE], "timestamp_utc")
    cycles = store("production_cycles", production_cycles(staged, width))
    deltas = store("counter_deltas", counter_deltas(staged, width))
    alarms = store("alarm_report", alarm_report(staged, width))
    production = store("production_report", production_report(cycles, deltas, alarms, width))
    store("utilization_report", utilization_report(staged, as_of, width))
    store("fleet_snapshot", fleet_snapshot(staged, spark.table(roster_table), as_of))
    return production


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the folder's feed and roster in the catalog and refresh the warehouse from them."""
    for name in ("decoded_feed", "machine_roster"):
        point_table(spark, f"{DATABASE}.{name}", table_path(data_dir, name))
    return warehouse_refresh(spark, f"{DATABASE}.decoded_feed", f"{DATABASE}.machine_roster")


def star_schema(report: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The production report as facts, with its machine and program dimensions.

    Keys are MD5 texts in which a missing part counts as empty.  The machine dimension holds
    the roster and every other machine of the facts.
    """
    def key(*parts):
        return surrogate_key(*parts, nulls_as_empty=True)

    facts = report.select(
        key("production_machineno", "production_starttime").alias("production_key"),
        key("production_machineno").alias("machine_key"), key("production_progname").alias("program_key"),
        "production_day", "production_starttime", "production_endtime", "production_hitscount",
        "production_processtime", "production_waitiingtime", "production_stoppingtime",
        "production_alarmcount")
    listed = roster.select(key("machine_code").alias("machine_key"), *roster.columns)
    others = report.select(key("production_machineno").alias("machine_key"),
                           F.col("production_machineno").alias("machine_code")).distinct()
    machines = latest_per_key(listed.unionByName(others, allowMissingColumns=True),
                              ["machine_key"], ["machine_no"])
    programs = report.groupBy(key("production_progname").alias("program_key")).agg(
        F.max("production_progname").alias("production_progname"))
    return facts, machines, programs


def production_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts and dimensions, built from the stored production report; returns the facts."""
    facts, machines, programs = star_schema(production_report_job(spark, data_dir),
                                            read_table(spark, data_dir, "machine_roster"))
    publish_and_read(spark, machines, "dim_machine")
    publish_and_read(spark, programs, "dim_program")
    return publish_and_read(spark, facts, "fact_production", ["production_day"])


def restatement(before: DataFrame, now: DataFrame, last_day: F.Column) -> DataFrame:
    """Cycles, hits and stopping seconds per machine and day in two production reports, and
    their change, for days before `last_day`."""
    both = before.withColumn("_side", F.lit("before")).unionByName(now.withColumn("_side", F.lit("now")))
    measures = {"cycles": (F.lit(1), ""), "hits": (F.col("production_hitscount"), ""),
                "stopping": (F.col("production_stoppingtime"), "_s")}
    sums = both.filter(F.col("production_day") < last_day) \
        .groupBy("production_machineno", "production_day").agg(*[
            F.sum(F.when(F.col("_side") == side, value)).alias(f"{name}_{side}{unit}")
            for name, (value, unit) in measures.items() for side in ("before", "now")])
    columns = []
    for name, (_, unit) in measures.items():
        was, is_now = f"{name}_before{unit}", f"{name}_now{unit}"
        columns += [was, is_now, safe_subtract(is_now, was).alias(f"{name}_change{unit}")]
    return sums.select("production_machineno", "production_day", *columns)


def production_restatement_job(spark: SparkSession, data_dir: str,
                               cutoff: str = "2025-02-14 16:00:00") -> DataFrame:
    """Compare the production figures known at `cutoff` (UTC) with those of the whole log."""
    raw = tag_log(spark, data_dir)
    width = chunk_seconds_for(raw)
    staged = publish_and_read(spark, staged_readings(raw, PRODUCTION_TAGS), "production_readings")
    known = staged.filter(F.col("ingested_at") <= F.lit(f"{cutoff}Z").cast("timestamp"))
    local_day = F.to_date(F.timestamp_add("HOUR", F.lit(LOCAL_OFFSET_HOURS), F.lit(cutoff).cast("timestamp_ntz")))
    return restatement(production_report_from_staged(known, width),
                       production_report_from_staged(staged, width), local_day)


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

PRODUCTION_STAR_SCHEMA_SQL = f"""
SELECT md5(coalesce(production_machineno, '') || '-' || CAST(production_starttime AS VARCHAR)) AS production_key,
       md5(coalesce(production_machineno, '')) AS machine_key, md5(coalesce(production_progname, '')) AS program_key,
       production_day, production_starttime, production_endtime, production_hitscount, production_processtime,
       production_waitiingtime, production_stoppingtime, production_alarmcount
FROM ({PRODUCTION_REPORT_SQL}) r
"""

_SUMS_SQL = """
SELECT production_machineno AS m, production_day AS d, count(*) AS c, sum(production_hitscount) AS h,
       sum(production_stoppingtime) AS s
FROM ({report}) r WHERE production_day < DATE '2025-02-15' GROUP BY 1, 2
"""

# 'before' shadows tag_log with the rows loaded by the default cutoff.
PRODUCTION_RESTATEMENT_SQL = f"""
WITH n AS ({_SUMS_SQL.format(report=PRODUCTION_REPORT_SQL)}),
b AS (WITH known AS (SELECT * FROM tag_log WHERE ingested_at <= TIMESTAMPTZ '2025-02-14 16:00:00+00')
      {_SUMS_SQL.format(report=PRODUCTION_REPORT_SQL.replace("FROM tag_log", "FROM known"))})
SELECT coalesce(n.m, b.m) AS production_machineno, coalesce(n.d, b.d) AS production_day,
       b.c, n.c, coalesce(n.c, 0) - coalesce(b.c, 0), b.h, n.h, coalesce(n.h, 0) - coalesce(b.h, 0),
       b.s, n.s, coalesce(n.s, 0) - coalesce(b.s, 0)
FROM n FULL JOIN b ON n.m IS NOT DISTINCT FROM b.m AND n.d = b.d
"""

# The production report's SQL, with the feed in place of the decoded tag log.
WAREHOUSE_REFRESH_SQL = PRODUCTION_REPORT_SQL.replace(STAGED_READINGS_SQL, CONFORM_DECODED_FEED_SQL)
