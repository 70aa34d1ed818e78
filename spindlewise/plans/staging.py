"""Decoding the raw tag log into staged readings.

The staged table is one wide, sparse row per raw reading: only the fields of
the row's own tag are filled.  Decoding is a single projection without any
shuffle, so it runs at scan speed and keeps one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.session import output_dir
from spindlewise.sources.tables import publish_version, read_table, tag_log

STAGED_COLUMNS = [
    "monitor_machineno", "timestamp_sgt", "timestamp_utc", "status", "value", "pointname",
    "opctag", "monitor_diameter", "monitor_elapsed", "monitor_phdt", "monitor_progress",
    "spindlefieldraw", "monitor_spindle", "machine_mode", "alarm_content", "alarm_alarmcode",
    "statuserrorcode", "monitor_program", "machinestate", "monitor_toolno", "monitor_nu",
    "machine_no", "ingested_at",
]

STAGED_TYPES = {
    "monitor_machineno": "string", "timestamp_sgt": "timestamp_ntz",
    "timestamp_utc": "timestamp_ntz", "status": "int", "value": "string",
    "pointname": "string", "opctag": "string", "monitor_diameter": "double",
    "monitor_elapsed": "int", "monitor_phdt": "int", "monitor_progress": "int",
    "spindlefieldraw": "string", "monitor_spindle": "string", "machine_mode": "string",
    "alarm_content": "string", "alarm_alarmcode": "int", "statuserrorcode": "string",
    "monitor_program": "string", "machinestate": "int", "monitor_toolno": "int",
    "monitor_nu": "int", "machine_no": "int", "ingested_at": "timestamp",
}


def tag_filter(*tags: str):
    """Predicate for rows whose tag is one of `tags`.

    The `endswith` terms reach the Parquet scan as pushed filters; the exact
    tag test follows.
    """
    pn = F.col("pointname")
    coarse = None
    for t in tags:
        term = pn.endswith("." + t) | (pn == t)
        coarse = term if coarse is None else coarse | term
    return coarse & d.tag_of(pn).isin(*tags)


def status_fields(value="value") -> dict:
    spindle = d.status_spindle_field(value)
    return {
        "monitor_elapsed": d.status_elapsed(value),
        "monitor_phdt": d.status_hits(value),
        "monitor_progress": d.status_progress(value),
        "spindlefieldraw": spindle,
        "monitor_spindle": d.spindle_mask(spindle),
        "machine_mode": d.status_mode(value),
        "statuserrorcode": d.status_error_token(value),
        "monitor_program": d.status_program(value),
    }


def decode_status(raw: DataFrame) -> DataFrame:
    """Status readings with run time, hits, progress, spindle, mode, error token, program."""
    f = status_fields()
    return raw.filter(tag_filter(d.STATUS)).select(
        "machine_no", "timestamp_utc", "timestamp_sgt", "value",
        *[c.alias(n) for n, c in f.items()])


def decode_tools_measurements(raw: DataFrame) -> DataFrame:
    """Tools, Diameter and MachineState readings with their typed fields."""
    tag = d.tag_of("pointname")
    return raw.filter(tag_filter(d.TOOLS, d.DIAMETER, d.MACHINE_STATE)).select(
        "machine_no", "timestamp_utc", "timestamp_sgt", tag.alias("opctag"), "value",
        F.when(tag == d.TOOLS, d.tools_number("value")).alias("monitor_toolno"),
        F.when(tag == d.TOOLS, d.tools_counter("value")).alias("monitor_nu"),
        F.when(tag == d.DIAMETER, d.diameter_mm("value")).alias("monitor_diameter"),
        F.when(tag == d.MACHINE_STATE, d.machine_state_code("value")).alias("machinestate"),
    )


def decode_errors(raw: DataFrame) -> DataFrame:
    """Error readings with program, alarm message and alarm code."""
    return raw.filter(tag_filter(d.ERROR)).select(
        "machine_no", "timestamp_utc", "timestamp_sgt", "value",
        d.error_program("value").alias("error_program"),
        d.error_message("value").alias("alarm_content"),
        d.error_code("value").alias("alarm_alarmcode"),
    )


KNOWN_TAGS = (d.STATUS, d.TOOLS, d.DIAMETER, d.MACHINE_STATE, d.ERROR)


def _staged_branch(rows: DataFrame, fields: dict, keep: list[str]) -> DataFrame:
    """Project rows of some tags onto the staged schema and `keep`; other fields are NULL."""
    common = {
        "monitor_machineno": d.machine_code("machine_no"),
        "opctag": d.tag_of("pointname"),
        "machine_no": F.col("machine_no").cast("int"),
    }
    cols = []
    for n in STAGED_COLUMNS:
        if n in fields:
            c = fields[n]
        elif n in common:
            c = common[n]
        elif n in rows.columns:
            c = F.col(n)
        else:
            c = F.lit(None)
        cols.append(c.cast(STAGED_TYPES[n]).alias(n))
    return rows.select(*cols, *keep)


def staged_readings(raw: DataFrame, tags: tuple | None = None, keep: list[str] = ()) -> DataFrame:
    """Decode raw readings into the staged schema, one row out per row in.

    Rows are decoded in one branch per tag family (Status; Tools, Diameter
    and MachineState; Error; everything else) and the branches are unioned.
    Each branch filters at the scan and compiles to a small generated
    method; a single projection holding every decoder is about twice as
    slow because its generated code grows too large to be compiled well.
    With `tags`, only the branches for those tags are built.  Columns named in
    `keep` are passed through after the staged ones.
    """
    tag = d.tag_of("pointname")
    v = "value"
    wanted = set(tags) if tags else None

    def want(*names):
        return wanted is None or bool(wanted & set(names))

    branches = []
    if want(d.STATUS):
        branches.append(_staged_branch(raw.filter(tag_filter(d.STATUS)), status_fields(v), keep))
    if want(d.TOOLS, d.DIAMETER, d.MACHINE_STATE):
        measures = [t for t in (d.TOOLS, d.DIAMETER, d.MACHINE_STATE) if want(t)]
        branches.append(_staged_branch(raw.filter(tag_filter(*measures)), {
            "monitor_toolno": F.when(tag == d.TOOLS, d.tools_number(v)),
            "monitor_nu": F.when(tag == d.TOOLS, d.tools_counter(v)),
            "monitor_diameter": F.when(tag == d.DIAMETER, d.diameter_mm(v)),
            "machinestate": F.when(tag == d.MACHINE_STATE, d.machine_state_code(v)),
        }, keep))
    if want(d.ERROR):
        branches.append(_staged_branch(raw.filter(tag_filter(d.ERROR)), {
            "alarm_content": d.error_message(v),
            "alarm_alarmcode": d.error_code(v),
            "monitor_program": d.error_program(v),
        }, keep))
    if wanted is None:
        other = ~F.coalesce(tag.isin(*KNOWN_TAGS), F.lit(False))
        branches.append(_staged_branch(raw.filter(other), {}, keep))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def conform_decoded(feed: DataFrame, as_of) -> DataFrame:
    """Conform an already decoded upstream feed to the staged schema.

    Nothing is re-decoded from the payload; the machine number is read from
    the machine code and the load time is the given instant.
    """
    code = F.col("monitor_machineno")
    number = F.when(code.rlike(r"^[0-9]+\z"), code.try_cast("int"))
    extra = {"status": F.col("quality"), "machine_no": number,
             "ingested_at": F.lit(as_of).cast("timestamp")}
    return feed.select(*[
        (extra[n] if n in extra else F.col(n)).cast(STAGED_TYPES[n]).alias(n)
        for n in STAGED_COLUMNS])


DEFAULT_AS_OF = "2025-03-01 00:00:00"


def decode_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_status(tag_log(spark, data_dir))


def decode_tools_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_tools_measurements(tag_log(spark, data_dir))


def decode_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_errors(tag_log(spark, data_dir))


def staged_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole tag log and publish it as the staged table, replacing
    any earlier version; returns the published table."""
    return publish_and_read(spark, staged_readings(tag_log(spark, data_dir)), "staged_readings")


def publish_and_read(spark: SparkSession, df: DataFrame, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` in full as a new version of table `name` under the output folder and
    read it back.  Results of earlier runs stay readable.

    With `partition_by` (a day column) later readers of one day prune the
    rest; the read-back keeps the original column order and types.
    """
    path = publish_version(df, f"{output_dir(spark)}/{name}", partition_by, name=name)
    back = spark.read.schema(df.schema).parquet(path) if partition_by else spark.read.parquet(path)
    return back.select(*df.columns)


def conform_decoded_feed_job(spark: SparkSession, data_dir: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Conform the upstream feed and publish it as its staged table."""
    feed = conform_decoded(read_table(spark, data_dir, "decoded_feed"), as_of)
    return publish_and_read(spark, feed, "staged_decoded_feed")


# ---- DuckDB SQL stating the same results, used to cross-check the jobs ------------------

# The staged table computed from a `tag_log` view with plain SQL string functions.
STAGED_READINGS_SQL = r"""
SELECT
  CASE WHEN machine_no IS NOT NULL THEN printf('%03d', machine_no) END AS monitor_machineno,
  timestamp_sgt, timestamp_utc, status, value, pointname, opctag,
  CASE WHEN opctag = 'Diameter'
        AND regexp_matches(value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
       THEN TRY_CAST(trim(value) AS DOUBLE) / 1000 END AS monitor_diameter,
  CASE WHEN opctag = 'Status' AND regexp_matches(value, 'AR[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(regexp_extract(value, 'AR([0-9]{2}):([0-9]{2}):([0-9]{2})', 1) AS INTEGER) * 3600
          + CAST(regexp_extract(value, 'AR([0-9]{2}):([0-9]{2}):([0-9]{2})', 2) AS INTEGER) * 60
          + CAST(regexp_extract(value, 'AR([0-9]{2}):([0-9]{2}):([0-9]{2})', 3) AS INTEGER)
  END AS monitor_elapsed,
  CASE WHEN opctag = 'Status'
       THEN TRY_CAST(NULLIF(regexp_extract(value, 'AH\s*([0-9]{1,7})', 1), '') AS INTEGER) END AS monitor_phdt,
  CASE WHEN opctag = 'Status'
       THEN TRY_CAST(NULLIF(regexp_extract(value, 'AP\s*([0-9]{1,3})', 1), '') AS INTEGER) END AS monitor_progress,
  CASE WHEN opctag = 'Status' THEN NULLIF(regexp_extract(value, '(ZS[^,]*)', 1), '') END AS spindlefieldraw,
  CASE WHEN opctag = 'Status' THEN right(NULLIF(regexp_extract(value, '(ZS[^,]*)', 1), ''), 6) END AS monitor_spindle,
  CASE WHEN opctag = 'Status' THEN NULLIF(regexp_extract(value, ',(MO[^,]*)', 1), '') END AS machine_mode,
  CASE WHEN opctag = 'Error' AND star_pos > 0 AND semi_pos > 0 AND semi_pos >= msg_start
       THEN trim(substr(value, msg_start, semi_pos - msg_start), ' ') END AS alarm_content,
  CASE WHEN opctag = 'Error'
       THEN TRY_CAST(NULLIF(regexp_extract(value, ';\s*([0-9]+)\s*$', 1), '') AS INTEGER) END AS alarm_alarmcode,
  CASE WHEN opctag = 'Status' THEN NULLIF(regexp_extract(value, ',(EC[^,]*)', 1), '') END AS statuserrorcode,
  CASE WHEN opctag = 'Status' THEN
         CASE WHEN strpos(value, ',FN') > 0 THEN trim(substr(value, strpos(value, ',FN') + 3), ' ') END
       WHEN opctag = 'Error' AND star_pos > 0 THEN
         CASE WHEN regexp_matches(value, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ')
              THEN CASE WHEN star_pos - 21 >= 0 THEN trim(substr(value, 19, star_pos - 21), ' ') END
              ELSE trim(substr(value, 1, star_pos - 1), ' ') END
  END AS monitor_program,
  CASE WHEN opctag = 'MachineState' AND regexp_matches(value, '^ *[+-]?[0-9]+ *$')
       THEN TRY_CAST(trim(value) AS INTEGER) END AS machinestate,
  CASE WHEN opctag = 'Tools'
       THEN TRY_CAST(NULLIF(regexp_extract(value, 'T([0-9]+)', 1), '') AS INTEGER) END AS monitor_toolno,
  CASE WHEN opctag = 'Tools'
       THEN TRY_CAST(NULLIF(regexp_extract(value, 'NU([0-9]+)', 1), '') AS INTEGER) END AS monitor_nu,
  CAST(machine_no AS INTEGER) AS machine_no, ingested_at
FROM (
  SELECT *, regexp_extract(pointname, '[^.]*$') AS opctag,
         strpos(value, '*') AS star_pos,
         CASE WHEN strpos(reverse(value), ';') > 0
              THEN length(value) - strpos(reverse(value), ';') + 1 ELSE 0 END AS semi_pos,
         CASE WHEN strpos(value, ' * ') > 0 THEN strpos(value, ' * ') + 3
              ELSE strpos(value, '*') + 1 END AS msg_start
  FROM tag_log
) t
"""

DECODE_STATUS_SQL = f"""
SELECT CAST(machine_no AS SMALLINT) AS machine_no, timestamp_utc, timestamp_sgt, value,
       monitor_elapsed, monitor_phdt, monitor_progress, spindlefieldraw, monitor_spindle,
       machine_mode, statuserrorcode, monitor_program
FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Status'
"""

DECODE_TOOLS_MEASUREMENTS_SQL = f"""
SELECT CAST(machine_no AS SMALLINT) AS machine_no, timestamp_utc, timestamp_sgt, opctag, value,
       monitor_toolno, monitor_nu, monitor_diameter, machinestate
FROM ({STAGED_READINGS_SQL}) s WHERE opctag IN ('Tools', 'Diameter', 'MachineState')
"""

DECODE_ERRORS_SQL = f"""
SELECT CAST(machine_no AS SMALLINT) AS machine_no, timestamp_utc, timestamp_sgt, value,
       monitor_program AS error_program, alarm_content, alarm_alarmcode
FROM ({STAGED_READINGS_SQL}) s WHERE opctag = 'Error'
"""
