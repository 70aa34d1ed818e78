"""Table utility jobs over the telemetry data set: projections, reshaping,
deduplication, keys, unions and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.functions.geo import haversine
from spindlewise.functions.keys import surrogate_key, width_bucket
from spindlewise.functions.web import url_host, url_parameter, url_path
from spindlewise.operators import reshape as r
from spindlewise.plans.common import MACHINE
from spindlewise.plans.staging import (DECODE_STATUS_SQL, DECODE_TOOLS_MEASUREMENTS_SQL,
                                       DEFAULT_AS_OF, STAGED_READINGS_SQL, conform_decoded,
                                       decode_status, decode_tools_measurements, staged_readings)
from spindlewise.sources.tables import TAG_LOG_COLUMNS, read_table, tag_log

READING_KEY = ["machine_no", "timestamp_utc", "pointname"]
# Winner among rows sharing a reading key: latest load, then payload, quality, local time.
LATEST_RANK = ["ingested_at", "value", "status", "timestamp_sgt"]
MODES = ["MOWORK", "MOWAIT", "MOIDLE", "MOSTOP", "MOALAM"]
UNPIVOT_FIELDS = ["monitor_elapsed", "monitor_phdt", "monitor_progress", "alarm_alarmcode",
                  "machinestate", "monitor_toolno", "monitor_nu"]
# Origin for site distances (Singapore), degrees.
ORIGIN_LAT, ORIGIN_LON = 1.3521, 103.8198


def latest_reading_dedupe(raw: DataFrame) -> DataFrame:
    """One whole row per reading key, the latest loaded (repeats and re-sends collapse)."""
    return r.latest_per_key(raw.select(*TAG_LOG_COLUMNS), READING_KEY, LATEST_RANK)


def mode_counts_pivot(raw: DataFrame) -> DataFrame:
    s = decode_status(raw).select(d.machine_code("machine_no").alias(MACHINE),
                                  F.to_date("timestamp_sgt").alias("reading_day"), "machine_mode")
    out = r.pivot_values(s, [MACHINE, "reading_day"], "machine_mode", MODES, agg="sum")
    return out.select(MACHINE, "reading_day",
                      *[F.col(m).cast("long").alias(m.lower()) for m in MODES])


def top_programs(raw: DataFrame, limit: int = 10) -> DataFrame:
    t = r.top_values(decode_status(raw), "monitor_program", limit, count_name="n_readings")
    return t.select("monitor_program", "n_readings", F.col("rank_no").cast("int"))


def reading_keys(raw: DataFrame) -> DataFrame:
    return raw.select(*READING_KEY, surrogate_key(*READING_KEY).alias("reading_key"))


def url_parts(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", url_host("url").alias("url_host"),
                        url_path("url").alias("url_path"),
                        url_parameter("url", "utm_source").alias("param_utm_source"),
                        url_parameter("url", "ref").alias("param_ref"))


def site_distances(roster: DataFrame, lat0: float = ORIGIN_LAT,
                   lon0: float = ORIGIN_LON) -> DataFrame:
    km = haversine(F.lit(lat0), F.lit(lon0), "site_lat", "site_lon", unit="km")
    return roster.select("machine_code", km.alias("distance_km"))


def diameter_histogram(raw: DataFrame, low: float = 0.0, high: float = 4.0,
                       buckets: int = 16) -> DataFrame:
    """Counts per equal-width bin; 0 below the range, buckets + 1 at or above it."""
    dia = F.col("monitor_diameter")
    b = width_bucket(dia, low, high, buckets)
    return (decode_tools_measurements(raw).filter(dia.isNotNull())
            .groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("n_readings")))


def unpivot_decoded_fields(feed: DataFrame) -> DataFrame:
    return r.unpivot_columns(feed, ["monitor_machineno", "timestamp_utc", "opctag"],
                             UNPIVOT_FIELDS, "field_name", "field_value")


def sample_readings(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each stored row with probability `fraction`.

    `raw` is read from files.  A row is kept by a hash of the seed, its file's name and its
    place there, so the same seed gives the same rows however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return raw.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))


# ---- jobs ----------------------------------------------------------------------

def select_except_job(spark: SparkSession, data_dir: str,
                      exclude=("INGESTED_AT", "Status"), prefix: str = "raw_") -> DataFrame:
    return r.select_except(tag_log(spark, data_dir), exclude, prefix)


def blank_to_null_job(spark, data_dir):
    return r.blank_to_null(read_table(spark, data_dir, "tag_export"))


def mode_counts_pivot_job(spark, data_dir):
    return mode_counts_pivot(tag_log(spark, data_dir))


def latest_reading_dedupe_job(spark, data_dir):
    return latest_reading_dedupe(tag_log(spark, data_dir))


def top_programs_job(spark, data_dir, limit: int = 10):
    return top_programs(tag_log(spark, data_dir), limit)


def unpivot_decoded_fields_job(spark, data_dir):
    return unpivot_decoded_fields(read_table(spark, data_dir, "decoded_feed"))


def reading_keys_job(spark, data_dir):
    return reading_keys(tag_log(spark, data_dir))


def url_parts_job(spark, data_dir):
    return url_parts(read_table(spark, data_dir, "pages"))


def site_distances_job(spark, data_dir):
    return site_distances(read_table(spark, data_dir, "machine_roster"))


def diameter_histogram_job(spark, data_dir):
    return diameter_histogram(tag_log(spark, data_dir))


def sample_readings_by_tag_job(spark, data_dir, fraction: float = 0.01, seed: int = 17):
    # sampled straight from the scan: its row order is fixed, so a retried task
    # draws the same rows (after a shuffle the order within a partition may differ)
    return sample_readings(read_table(spark, data_dir, "tag_log"), fraction, seed)


def union_tag_sources_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    staged = staged_readings(tag_log(spark, data_dir))
    feed = conform_decoded(read_table(spark, data_dir, "decoded_feed"), as_of)
    return r.union_tables({"tag_log": staged, "decoded_feed": feed})


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

_CODE_SQL = "CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END"

MODE_COUNTS_PIVOT_SQL = f"""
SELECT {_CODE_SQL} AS monitor_machineno, CAST(timestamp_sgt AS DATE) AS reading_day,
       count(*) FILTER (WHERE machine_mode = 'MOWORK') AS mowork,
       count(*) FILTER (WHERE machine_mode = 'MOWAIT') AS mowait,
       count(*) FILTER (WHERE machine_mode = 'MOIDLE') AS moidle,
       count(*) FILTER (WHERE machine_mode = 'MOSTOP') AS mostop,
       count(*) FILTER (WHERE machine_mode = 'MOALAM') AS moalam
FROM ({DECODE_STATUS_SQL}) s GROUP BY 1, 2
"""

TOP_PROGRAMS_SQL = f"""
SELECT monitor_program, n_readings, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT monitor_program, count(*) AS n_readings,
         row_number() OVER (ORDER BY count(*) DESC, monitor_program) AS rank_no
  FROM ({DECODE_STATUS_SQL}) s WHERE monitor_program IS NOT NULL GROUP BY 1) t
WHERE rank_no <= 10
"""

SELECT_EXCEPT_SQL = """
SELECT machine_no AS raw_machine_no, timestamp_utc AS raw_timestamp_utc,
       timestamp_sgt AS raw_timestamp_sgt, value AS raw_value, pointname AS raw_pointname
FROM tag_log
"""

BLANK_TO_NULL_SQL = """
SELECT NULLIF(monitor_machineno, '') AS monitor_machineno, NULLIF(timestamp_utc, '') AS timestamp_utc,
       NULLIF(timestamp_sgt, '') AS timestamp_sgt, NULLIF(quality, '') AS quality,
       NULLIF(value, '') AS value, NULLIF(pointname, '') AS pointname,
       NULLIF(source_file, '') AS source_file
FROM tag_export
"""

READING_KEYS_SQL = """
SELECT machine_no, timestamp_utc, pointname,
       md5(concat_ws('-', coalesce(CAST(machine_no AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                     coalesce(CAST(timestamp_utc AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                     coalesce(pointname, '_dbt_utils_surrogate_key_null_'))) AS reading_key
FROM tag_log
"""

URL_PARTS_SQL = """
SELECT page_id,
  split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                        '/', 1), '?', 1) AS url_host,
  split_part(CASE WHEN s < 1 THEN u ELSE substr(u, s + 1) END, '?', 1) AS url_path,
  CASE WHEN strpos(url, 'utm_source=') > 0
       THEN NULLIF(split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1), '') END AS param_utm_source,
  CASE WHEN strpos(url, 'ref=') > 0
       THEN NULLIF(split_part(substr(url, strpos(url, 'ref=') + 4), '&', 1), '') END AS param_ref
FROM (SELECT *, CASE WHEN strpos(u, '/') > 0 THEN strpos(u, '/') ELSE strpos(u, '?') - 1 END AS s
      FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS u FROM pages) a) b
"""

SITE_DISTANCES_SQL = """
SELECT machine_code,
       1.60934 * 2 * 3961 * asin(sqrt(pow(sin(radians(site_lat - 1.3521) / 2), 2)
         + cos(radians(1.3521)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - 103.8198) / 2), 2)))
         AS distance_km
FROM machine_roster
"""

DIAMETER_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN monitor_diameter < 0 THEN 0 WHEN monitor_diameter >= 4 THEN 17
                 ELSE floor(monitor_diameter / 0.25) + 1 END AS INTEGER) AS bucket,
       count(*) AS n_readings
FROM ({DECODE_TOOLS_MEASUREMENTS_SQL}) t WHERE monitor_diameter IS NOT NULL GROUP BY 1
"""

UNPIVOT_DECODED_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT monitor_machineno, timestamp_utc, opctag, '{c}' AS field_name, "
    f"CAST({c} AS VARCHAR) AS field_value FROM decoded_feed" for c in UNPIVOT_FIELDS)

CONFORM_DECODED_FEED_SQL = """
SELECT monitor_machineno, timestamp_sgt, timestamp_utc, quality AS status, value, pointname, opctag,
       monitor_diameter, monitor_elapsed, monitor_phdt, monitor_progress, spindlefieldraw,
       monitor_spindle, machine_mode, alarm_content, alarm_alarmcode, statuserrorcode,
       monitor_program, machinestate, monitor_toolno, monitor_nu,
       CASE WHEN regexp_matches(monitor_machineno, '^[0-9]+$') THEN TRY_CAST(monitor_machineno AS INTEGER) END
         AS machine_no,
       TIMESTAMPTZ '2025-03-01 00:00:00+00' AS ingested_at
FROM decoded_feed
"""

UNION_TAG_SOURCES_SQL = f"""
SELECT 'tag_log' AS source_relation, * FROM ({STAGED_READINGS_SQL}) a
UNION ALL
SELECT 'decoded_feed' AS source_relation, * FROM ({CONFORM_DECODED_FEED_SQL}) b
"""
