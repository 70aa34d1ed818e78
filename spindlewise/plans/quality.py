"""Declared checks of the raw, staged and report tables.

Each `check_*` job returns its violations.  `staging_checks` and
`model_checks` run the declared not-null and accepted-value checks and
publish one report row per check with warn and error flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.operators import checks as q
from spindlewise.plans.alarms import alarm_report
from spindlewise.operators.sequence import plan_chunk_seconds
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, chunk_seconds_for, machine_sequence
from spindlewise.plans.cycles import (PRODUCTION_CYCLES_SQL, counter_deltas, production_cycles,
                                      staged_for)
from spindlewise.plans.production import production_report
from spindlewise.plans.snapshot import fleet_snapshot
from spindlewise.plans.staging import (DECODE_STATUS_SQL, STAGED_READINGS_SQL, decode_status,
                                       publish_and_read, staged_readings)
from spindlewise.plans.utilization import utilization_report
from spindlewise.sources.tables import TAG_LOG_COLUMNS, read_table, tag_log

# Placeholder payloads that controllers send instead of a reading.
DEFAULT_DENY = ["n/a", "NaN", "null", "#ERR comm timeout"]
REPORT_COLUMNS = ["check_name", "column_name", "failures", "should_warn", "should_error"]


def _roster(spark, data_dir):
    return read_table(spark, data_dir, "machine_roster")


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs per column, counted in one pass: check_name, column_name, failures."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])))
    return rows.select(F.lit("not_null").alias("check_name"), "column_name", "failures")


def _unknown_values(df: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    """Number of distinct values outside the accepted ones: check_name, column_name, failures."""
    return q.accepted_values(df, column, accepted).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("accepted_values").alias("check_name"), F.lit(column).alias("column_name"), "failures")


def staging_checks(staged: DataFrame, roster: DataFrame) -> DataFrame:
    cols = ["machine_no", "timestamp_utc", "timestamp_sgt", "ingested_at"]
    machines = roster.select(F.col("machine_no").cast("int"))
    return q.with_flags(_null_counts(staged, cols).unionByName(
        _unknown_values(staged, "machine_no", machines)))


def model_checks(tables: dict[str, DataFrame], roster: DataFrame) -> DataFrame:
    """Not-null and accepted-value checks of the built report tables."""
    not_null = {
        "counter_deltas": ["monitor_machineno", "production_day", "ts_start"],
        "production_report": ["production_machineno", "production_day", "production_starttime"],
        "utilization_report": ["utilization_day", "utilization_machineno", "utilization_time"],
    }
    accepted = {"production_cycles": "monitor_machineno", "alarm_report": "machine_code",
                "fleet_snapshot": "monitor_machineno"}
    codes = roster.select("machine_code")
    checks = [(table, _null_counts(tables[table], cols)) for table, cols in not_null.items()]
    checks += [(table, _unknown_values(tables[table], col, codes)) for table, col in accepted.items()]
    rows = [check.select(F.lit(table).alias("table_name"), "*") for table, check in checks]
    return q.with_flags(reduce(DataFrame.unionByName, rows))


def build_report_tables(staged: DataFrame, roster: DataFrame, as_of: str,
                        chunk_seconds: int) -> dict[str, DataFrame]:
    cycles = production_cycles(staged, chunk_seconds)
    deltas = counter_deltas(staged, chunk_seconds)
    alarms = alarm_report(staged, chunk_seconds)
    return {
        "production_cycles": cycles, "counter_deltas": deltas, "alarm_report": alarms,
        "fleet_snapshot": fleet_snapshot(staged, roster, as_of),
        "production_report": production_report(cycles, deltas, alarms, chunk_seconds),
        "utilization_report": utilization_report(staged, as_of, chunk_seconds),
    }


def staging_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = staging_checks(staged_readings(tag_log(spark, data_dir)), _roster(spark, data_dir))
    return publish_and_read(spark, report.select(*REPORT_COLUMNS), "staging_checks")


def model_checks_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    raw = tag_log(spark, data_dir)
    width = chunk_seconds_for(raw)
    roster = _roster(spark, data_dir)
    tables = build_report_tables(staged_readings(raw), roster, as_of, width)
    report = model_checks(tables, roster)
    return publish_and_read(spark, report.select("table_name", *REPORT_COLUMNS), "model_checks")


# ---- raw log checks ----------------------------------------------------------

def check_null_machines_job(spark, data_dir):
    return q.not_null(tag_log(spark, data_dir), "machine_no").select(*TAG_LOG_COLUMNS)


def check_blank_values_job(spark, data_dir):
    return q.not_empty_string(tag_log(spark, data_dir), "value").select(*TAG_LOG_COLUMNS)


def check_rejected_payloads_job(spark, data_dir, deny: list[str] | None = None):
    return q.rejected_values(tag_log(spark, data_dir), "value", deny or DEFAULT_DENY)


def check_clock_offset_job(spark, data_dir, offset_hours: int = 8):
    raw = tag_log(spark, data_dir)
    expected = F.timestamp_add("HOUR", F.lit(offset_hours), F.col("timestamp_utc"))
    return q.expression_true(raw, F.col("timestamp_sgt") == expected).select(*TAG_LOG_COLUMNS)


def check_unique_readings_job(spark, data_dir):
    return q.unique_combination(tag_log(spark, data_dir),
                                ["machine_no", "timestamp_utc", "pointname"])


def check_roster_relationship_job(spark, data_dir):
    raw = tag_log(spark, data_dir)
    roster = _roster(spark, data_dir).select(F.col("machine_no").alias("roster_no"))
    return q.relationship(raw, "machine_no", roster, "roster_no").select("machine_no")


def check_quality_proportion_job(spark, data_dir, at_least: float = 0.99):
    raw = tag_log(spark, data_dir).withColumn(MACHINE, d.machine_code("machine_no"))
    return q.not_null_proportion(raw, "status", at_least, 1.0, [MACHINE])


# ---- staged and decoded checks ----------------------------------------------

def check_accepted_machines_job(spark, data_dir):
    staged = staged_readings(tag_log(spark, data_dir))
    codes = _roster(spark, data_dir).select("machine_code")
    return q.accepted_values(staged, MACHINE, codes)


def check_progress_range_job(spark, data_dir):
    status = decode_status(tag_log(spark, data_dir))
    return q.accepted_range(status, "monitor_progress", 0, 100).select(
        "machine_no", "timestamp_utc", "value", "monitor_progress")


def check_diameter_reported_job(spark, data_dir):
    staged = staged_readings(tag_log(spark, data_dir))
    return q.at_least_one(staged, "monitor_diameter", [MACHINE])


def check_program_varies_job(spark, data_dir):
    status = decode_status(tag_log(spark, data_dir)).withColumn(
        MACHINE, d.machine_code("machine_no"))
    return q.not_constant(status, "monitor_program", [MACHINE])


def check_staged_rowcount_job(spark, data_dir):
    raw = tag_log(spark, data_dir)
    a = raw.select(d.machine_code("machine_no").alias(MACHINE))
    b = staged_readings(raw).select(MACHINE)
    return q.equal_rowcount(a, b, [MACHINE]).select(MACHINE, "count_a", "count_b", "diff")


# ---- cycle checks ------------------------------------------------------------

def _cycles(spark, data_dir):
    staged, width = staged_for(spark, data_dir, d.STATUS)
    return production_cycles(staged, width)


def check_unique_cycle_id_job(spark, data_dir):
    return q.unique(_cycles(spark, data_dir), "production_cycle_id")


def cycle_sequence_violations(cycles: DataFrame) -> DataFrame:
    """Cycle ids that do not follow the machine's previous id by one.

    Ordered per machine with chunked windows on the id, so a machine with
    very many cycles is spread over several tasks.
    """
    c = cycles.select(MACHINE, "production_cycle_id")
    seq = machine_sequence(["production_cycle_id"], "production_cycle_id",
                           plan_chunk_seconds(c, [MACHINE], "production_cycle_id"))
    s = seq.finish(seq.neighbours(c, prev={"previous_id": "production_cycle_id"}))
    return s.filter(F.col("previous_id").isNotNull() &
                    (F.col("production_cycle_id") != F.col("previous_id") + 1))


def cycle_range_violations(cycles: DataFrame) -> DataFrame:
    """Cycles that are empty, open, or do not end exactly where the next one starts."""
    c = cycles.select(MACHINE, "production_cycle_id", "cycle_start_sgt", "cycle_end_sgt")
    # of cycles with the same start, the open one is last
    c = c.withColumn("_open", F.col("cycle_end_sgt").isNull())
    seq = machine_sequence(["cycle_start_sgt", "_open", "cycle_end_sgt", "production_cycle_id"],
                           "cycle_start_sgt", plan_chunk_seconds(c, [MACHINE], "cycle_start_sgt"))
    s = seq.finish(seq.neighbours(c, next={"next_start": "cycle_start_sgt",
                                           "_has_next": F.lit(True)}))
    lo, hi, n = F.col("cycle_start_sgt"), F.col("cycle_end_sgt"), F.col("next_start")
    ok = lo.isNotNull() & hi.isNotNull() & (lo < hi) & (F.col("_has_next").isNull() | (hi == n))
    return s.filter(~F.coalesce(ok, F.lit(False))).drop("_has_next", "_open")


def check_cycle_sequence_job(spark, data_dir):
    return cycle_sequence_violations(_cycles(spark, data_dir)).select(
        MACHINE, "production_cycle_id", "previous_id")


def check_cycle_ranges_job(spark, data_dir):
    return cycle_range_violations(_cycles(spark, data_dir)).select(
        MACHINE, "production_cycle_id", "cycle_start_sgt", "cycle_end_sgt", "next_start")


def check_fewer_cycles_than_status_job(spark, data_dir):
    cycles = _cycles(spark, data_dir).select(MACHINE)
    status = decode_status(tag_log(spark, data_dir)).select(
        d.machine_code("machine_no").alias(MACHINE))
    return q.fewer_rows(cycles, status, [MACHINE]).select(
        MACHINE, "count_a", "count_b", "row_count_delta")


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

TAG_LOG_SQL_COLUMNS = "machine_no, timestamp_utc, timestamp_sgt, status, value, pointname, ingested_at"

CHECK_NULL_MACHINES_SQL = f"SELECT {TAG_LOG_SQL_COLUMNS} FROM tag_log WHERE machine_no IS NULL"

CHECK_BLANK_VALUES_SQL = f"SELECT {TAG_LOG_SQL_COLUMNS} FROM tag_log WHERE trim(value, ' ') = ''"

CHECK_REJECTED_PAYLOADS_SQL = """
SELECT DISTINCT value FROM tag_log WHERE value IN ('n/a', 'NaN', 'null', '#ERR comm timeout')
"""

CHECK_CLOCK_OFFSET_SQL = f"""
SELECT {TAG_LOG_SQL_COLUMNS} FROM tag_log WHERE timestamp_sgt <> timestamp_utc + INTERVAL 8 HOUR
"""

CHECK_UNIQUE_READINGS_SQL = """
SELECT machine_no, timestamp_utc, pointname, count(*) AS n_records
FROM tag_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_ROSTER_RELATIONSHIP_SQL = """
SELECT t.machine_no FROM tag_log t
WHERE t.machine_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM machine_roster r WHERE r.machine_no = t.machine_no)
"""

CHECK_QUALITY_PROPORTION_SQL = """
SELECT monitor_machineno, not_null_share FROM (
  SELECT CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END AS monitor_machineno,
         count(status) / count(*) AS not_null_share
  FROM tag_log GROUP BY 1) g
WHERE not_null_share < 0.99 OR not_null_share > 1
"""

CHECK_ACCEPTED_MACHINES_SQL = f"""
SELECT monitor_machineno AS value_field, count(*) AS n_records
FROM ({STAGED_READINGS_SQL}) s
WHERE monitor_machineno IS NOT NULL
  AND monitor_machineno NOT IN (SELECT machine_code FROM machine_roster)
GROUP BY 1
"""

CHECK_PROGRESS_RANGE_SQL = f"""
SELECT machine_no, timestamp_utc, value, monitor_progress FROM ({DECODE_STATUS_SQL}) s
WHERE monitor_progress < 0 OR monitor_progress > 100
"""

CHECK_DIAMETER_REPORTED_SQL = f"""
SELECT monitor_machineno FROM ({STAGED_READINGS_SQL}) s
GROUP BY 1 HAVING count(monitor_diameter) = 0
"""

CHECK_PROGRAM_VARIES_SQL = f"""
SELECT CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END AS monitor_machineno
FROM ({DECODE_STATUS_SQL}) s GROUP BY 1 HAVING count(DISTINCT monitor_program) = 1
"""

CHECK_STAGED_ROWCOUNT_SQL = f"""
WITH a AS (SELECT CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END AS m, count(*) AS count_a
           FROM tag_log GROUP BY 1),
b AS (SELECT monitor_machineno AS m, count(*) AS count_b FROM ({STAGED_READINGS_SQL}) s GROUP BY 1)
SELECT a.m AS monitor_machineno, count_a, count_b, abs(count_a - count_b) AS diff
FROM a JOIN b ON a.m IS NOT DISTINCT FROM b.m
"""

CHECK_UNIQUE_CYCLE_ID_SQL = f"""
SELECT production_cycle_id AS unique_field, count(*) AS n_records
FROM ({PRODUCTION_CYCLES_SQL}) c WHERE production_cycle_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_CYCLE_SEQUENCE_SQL = f"""
SELECT monitor_machineno, production_cycle_id, previous_id FROM (
  SELECT *, lag(production_cycle_id) OVER (PARTITION BY monitor_machineno ORDER BY production_cycle_id) AS previous_id
  FROM ({PRODUCTION_CYCLES_SQL}) c) t
WHERE previous_id IS NOT NULL AND production_cycle_id <> previous_id + 1
"""

CHECK_CYCLE_RANGES_SQL = f"""
SELECT monitor_machineno, production_cycle_id, cycle_start_sgt, cycle_end_sgt, next_start FROM (
  SELECT *, lead(cycle_start_sgt) OVER w AS next_start, lead(1) OVER w AS has_next
  FROM ({PRODUCTION_CYCLES_SQL}) c
  WINDOW w AS (PARTITION BY monitor_machineno ORDER BY cycle_start_sgt, cycle_end_sgt)) t
WHERE NOT coalesce(cycle_start_sgt IS NOT NULL AND cycle_end_sgt IS NOT NULL
                   AND cycle_start_sgt < cycle_end_sgt
                   AND (has_next IS NULL OR cycle_end_sgt = next_start), false)
"""

CHECK_FEWER_CYCLES_THAN_STATUS_SQL = f"""
WITH a AS (SELECT monitor_machineno AS m, count(*) AS count_a FROM ({PRODUCTION_CYCLES_SQL}) c GROUP BY 1),
b AS (SELECT CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END AS m, count(*) AS count_b
      FROM ({DECODE_STATUS_SQL}) s GROUP BY 1)
SELECT a.m AS monitor_machineno, count_a, count_b,
       CAST(CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS BIGINT)
         AS row_count_delta
FROM a JOIN b ON a.m IS NOT DISTINCT FROM b.m
"""

STAGING_CHECKS_SQL = f"""
WITH s AS ({STAGED_READINGS_SQL}),
r AS (
SELECT 'not_null' AS check_name, 'machine_no' AS column_name, count(*) FILTER (WHERE machine_no IS NULL) AS failures FROM s
UNION ALL SELECT 'not_null', 'timestamp_utc', count(*) FILTER (WHERE timestamp_utc IS NULL) FROM s
UNION ALL SELECT 'not_null', 'timestamp_sgt', count(*) FILTER (WHERE timestamp_sgt IS NULL) FROM s
UNION ALL SELECT 'not_null', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM s
UNION ALL SELECT 'accepted_values', 'machine_no', count(DISTINCT machine_no) FROM s
  WHERE machine_no IS NOT NULL AND machine_no NOT IN (SELECT machine_no FROM machine_roster))
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures,
       failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM r
"""
