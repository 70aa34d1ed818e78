"""Clean and complete input for the reports: quarantine of faulty readings, outages filled
from the upstream feed, and an audit of the payload decoding against that feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlewise.operators.asof import asof_label
from spindlewise.operators.reshape import union_tables
from spindlewise.operators.sequence import plan_chunk_seconds
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, chunk_seconds_for
from spindlewise.plans.monitoring import SILENT_PERIODS_SQL, silent_periods
from spindlewise.plans.staging import (STAGED_COLUMNS, STAGED_READINGS_SQL, conform_decoded,
                                       publish_and_read, staged_readings)
from spindlewise.plans.tables import CONFORM_DECODED_FEED_SQL, LATEST_RANK, READING_KEY
from spindlewise.sources.tables import TAG_LOG_COLUMNS, read_table, tag_log

# Fields that the payload decoders fill, in the order of the staged table.
DECODED_FIELDS = STAGED_COLUMNS[STAGED_COLUMNS.index("monitor_diameter"):STAGED_COLUMNS.index("machine_no")]


def quarantine_reasons(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Every reading with the reason to keep it out of the reports, NULL if there is none.

    A reading without a machine, of a machine that is not on the roster, or superseded by a
    later load of the same reading is kept out; of identical rows one is accepted.
    """
    listed = roster.select(F.col("machine_no").cast("bigint").alias("_listed")).distinct()
    latest_first = Window.partitionBy(*READING_KEY).orderBy(*[F.desc(c) for c in LATEST_RANK])
    checked = (raw.select(*TAG_LOG_COLUMNS)
               .withColumn("_place", F.row_number().over(latest_first))
               .join(listed, F.col("machine_no").cast("bigint") == F.col("_listed"), "left"))
    reason = (F.when(F.col("machine_no").isNull(), "null_machine")
              .when(F.col("_listed").isNull(), "unlisted_machine")
              .when(F.col("_place") > 1, "repeated_reading"))
    return checked.select(*TAG_LOG_COLUMNS, reason.alias("reason"))


def quarantine_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accepted readings, the quarantine with its reasons and the row count per
    reason; returns all readings with their reason."""
    checked = publish_and_read(spark, quarantine_reasons(
        tag_log(spark, data_dir), read_table(spark, data_dir, "machine_roster")), "checked_readings")
    publish_and_read(spark, checked.filter(F.col("reason").isNull()).drop("reason"), "accepted_readings")
    publish_and_read(spark, checked.filter(F.col("reason").isNotNull()), "quarantined_readings")
    publish_and_read(spark, checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")),
                     "quarantine_counts")
    return checked


def rows_in_gaps(feed: DataFrame, gaps: DataFrame, chunk_seconds: int) -> DataFrame:
    """Readings of `feed` strictly inside a gap of their machine.

    The gaps of a machine do not overlap, so only the latest one that began by then matters.
    """
    starts = gaps.filter(F.col(MACHINE).isNotNull()).withColumn("timestamp_utc", F.col("gap_start"))
    labelled = asof_label(feed, starts, [MACHINE], "timestamp_utc", F.struct("gap_start", "gap_end"),
                          "_gap", chunk_seconds)
    return labelled.filter((F.col("timestamp_utc") > F.col("_gap.gap_start")) &
                           (F.col("timestamp_utc") < F.col("_gap.gap_end"))).drop("_gap")


def backfill_log_gaps_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the staged log with its outages of over 30 minutes filled from the feed."""
    raw = tag_log(spark, data_dir)
    feed = conform_decoded(read_table(spark, data_dir, "decoded_feed"), as_of)
    filling = rows_in_gaps(feed, silent_periods(raw, chunk_seconds_for(raw)),
                           plan_chunk_seconds(feed, [MACHINE], "timestamp_utc"))
    return publish_and_read(spark, union_tables({"tag_log": staged_readings(raw), "decoded_feed": filling}),
                            "filled_readings")


def decode_again(feed: DataFrame) -> DataFrame:
    """The feed's key columns, its decoded fields as the struct `given`, and the same fields
    decoded anew from point name and payload as the struct `decoded`."""
    as_logged = feed.select("timestamp_utc", "timestamp_sgt", "value", "pointname",
                            F.lit(None).cast("smallint").alias("machine_no"),
                            F.lit(None).cast("timestamp").alias("ingested_at"),
                            F.struct(MACHINE, "opctag", *DECODED_FIELDS).alias("given"))
    return staged_readings(as_logged, keep=["given"]).select(
        "given", F.struct(*DECODED_FIELDS).alias("decoded"), "timestamp_utc", "pointname", "value")


def _agreement(name: str) -> Column:
    """'equal', 'only_feed', 'only_decoded' or 'different' for one field."""
    a, b = F.col(f"given.{name}"), F.col(f"decoded.{name}")
    equal = a.eqNullSafe(b)
    if name == "monitor_diameter":  # equal within one part in a billion; NaN equals only NaN
        close = F.abs(a - b) < F.least(F.abs(a), F.abs(b)) * 1e-9
        equal = equal | F.coalesce(~F.isnan(a) & ~F.isnan(b) & close, F.lit(False))
    return (F.when(equal, "equal").when(b.isNull(), "only_feed").when(a.isNull(), "only_decoded")
            .otherwise("different"))


def feed_decode_audit(both: DataFrame) -> DataFrame:
    """Per tag and decoded field: readings on which feed and decoders agree, or how they differ."""
    outcomes = ["equal", "only_feed", "only_decoded", "different"]
    verdicts = both.select(F.col("given.opctag").alias("opctag"),
                           *[_agreement(name).alias(name) for name in DECODED_FIELDS])
    counts = verdicts.groupBy("opctag").agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(*[F.count_if(F.col(name) == o).alias(f"n_{o}") for o in outcomes]).alias(name)
        for name in DECODED_FIELDS])
    fields = F.array(*[F.struct(F.lit(name).alias("field_name"), F.col(name).alias("n"))
                       for name in DECODED_FIELDS])
    return counts.select("opctag", "n_rows", F.inline(fields)).select(
        "opctag", "field_name", "n_rows", "n.*")


def decode_disagreements(both: DataFrame) -> DataFrame:
    """One row per reading and field on which feed and decoders differ, with both values."""
    fields = F.array(*[F.when(_agreement(name) != "equal", F.struct(
        F.lit(name).alias("field_name"), F.col(f"given.{name}").cast("string").alias("feed_value"),
        F.col(f"decoded.{name}").cast("string").alias("decoded_value"))) for name in DECODED_FIELDS])
    return both.select(f"given.{MACHINE}", "given.opctag", "timestamp_utc", "pointname", "value",
                       F.explode(F.array_compact(fields)).alias("_f")).select("*", "_f.*").drop("_f")


def feed_decode_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the decoders against the feed; the differing readings are published as a table."""
    both = decode_again(read_table(spark, data_dir, "decoded_feed"))
    publish_and_read(spark, decode_disagreements(both), "decode_disagreements")
    return feed_decode_audit(both)


def payload_format_profile(staged: DataFrame) -> DataFrame:
    """Readings per tag and payload format, and how many of them no decoder can read.

    A format is the payload with each run of digits as 0, of A-Z as A and of a-z as a.
    """
    form = F.col("value")
    for run, sign in (("[0-9]+", "0"), ("[A-Z]+", "A"), ("[a-z]+", "a")):
        form = F.regexp_replace(form, run, sign)
    decoded = F.coalesce(*[F.col(name).cast("string") for name in DECODED_FIELDS])
    return staged.groupBy("opctag", form.alias("payload_format")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(decoded.isNull()).alias("n_undecoded"),
        F.count_distinct("monitor_machineno").alias("n_machines"), F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"), F.min("value").alias("example"))


def payload_format_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_format_profile(staged_readings(tag_log(spark, data_dir)))


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

PAYLOAD_FORMAT_PROFILE_SQL = f"""
SELECT opctag, regexp_replace(regexp_replace(regexp_replace(value, '[0-9]+', '0', 'g'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g')
         AS payload_format, count(*) AS n_readings,
       count(*) FILTER (WHERE coalesce({", ".join(f"CAST({name} AS VARCHAR)" for name in DECODED_FIELDS)}) IS NULL) AS n_undecoded,
       count(DISTINCT monitor_machineno) AS n_machines, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc,
       min(value) AS example
FROM ({STAGED_READINGS_SQL}) s GROUP BY 1, 2
"""

QUARANTINE_READINGS_SQL = """
SELECT machine_no, timestamp_utc, timestamp_sgt, status, value, pointname, ingested_at,
       CASE WHEN machine_no IS NULL THEN 'null_machine'
            WHEN machine_no NOT IN (SELECT machine_no FROM machine_roster WHERE machine_no IS NOT NULL)
              THEN 'unlisted_machine'
            WHEN place > 1 THEN 'repeated_reading' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY machine_no, timestamp_utc, pointname
                                   ORDER BY ingested_at DESC, value DESC NULLS LAST, status DESC NULLS LAST,
                                            timestamp_sgt DESC) AS place FROM tag_log) t
"""

BACKFILL_LOG_GAPS_SQL = f"""
SELECT 'tag_log' AS source_relation, * FROM ({STAGED_READINGS_SQL}) s
UNION ALL
SELECT 'decoded_feed', * FROM ({CONFORM_DECODED_FEED_SQL}) f
WHERE EXISTS (SELECT 1 FROM ({SILENT_PERIODS_SQL}) g WHERE g.monitor_machineno = f.monitor_machineno
              AND f.timestamp_utc > g.gap_start AND f.timestamp_utc < g.gap_end)
"""

# Each feed row is numbered, decoded through the staged table's SQL and joined to itself.
FEED_DECODE_AUDIT_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM decoded_feed),
tag_log AS (SELECT CAST(NULL AS SMALLINT) AS machine_no, timestamp_utc, timestamp_sgt, CAST(id AS INTEGER) AS status,
                   value, pointname, CAST(NULL AS TIMESTAMPTZ) AS ingested_at FROM f),
d AS MATERIALIZED ({STAGED_READINGS_SQL})
""" + " UNION ALL ".join(f"""
SELECT f.opctag, '{name}' AS field_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.{name} IS NOT DISTINCT FROM d.{name}) AS n_equal,
       count(*) FILTER (WHERE f.{name} IS NOT NULL AND d.{name} IS NULL) AS n_only_feed,
       count(*) FILTER (WHERE f.{name} IS NULL AND d.{name} IS NOT NULL) AS n_only_decoded,
       count(*) FILTER (WHERE f.{name} <> d.{name}) AS n_different
FROM f JOIN d ON f.id = d.status GROUP BY 1""" for name in DECODED_FIELDS)
