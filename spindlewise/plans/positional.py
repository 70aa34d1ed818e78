"""Second decoder that reads payload fields at fixed character offsets with
numeric guards, and the comparison of both decoders.

The positional decoder feeds nothing downstream; it documents how the
controllers' fixed-width payloads read when no patterns are applied, and the
agreement job shows where the two readings of the same log differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.operators.checks import equal_tables
from spindlewise.plans.staging import KNOWN_TAGS, STAGED_COLUMNS, staged_readings
from spindlewise.sources.tables import stored, tag_log

POSITIONAL_COLUMNS = ["quality" if c == "status" else c for c in STAGED_COLUMNS[:21]]
RE_HMS = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
RE_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
RE_PLAIN_INTEGER = r"^\s*[0-9]+\s*\z"
PROGRAM_WIDTH = 255


def _after(v: Column, mark: str, width: int) -> Column:
    """`width` characters after the first occurrence of `mark` (NULL if absent)."""
    pos = F.instr(v, mark)
    return F.when(pos > 0, F.substring(v, pos + len(mark), width))


def positional_fields(value="value", tag="opctag") -> dict:
    v = F.col(value)
    t = F.col(tag) if isinstance(tag, str) else tag
    hms = _after(v, "AR", 8)
    elapsed = F.when(hms.rlike(RE_HMS),
                     F.substring(hms, 1, 2).cast("int") * 3600 +
                     F.substring(hms, 4, 2).cast("int") * 60 + F.substring(hms, 7, 2).cast("int"))
    star = F.instr(v, "*")
    rpos = F.instr(F.reverse(v), ";")
    semi = F.when(rpos > 0, F.length(v) - rpos + 1).otherwise(F.lit(0))
    spaced = F.instr(v, " * ")
    start = F.when(spaced > 0, spaced + 3).otherwise(star + 1)
    content = F.when((star > 0) & (semi > star) & (semi >= start),
                     F.trim(F.substring(v, start, semi - start)))
    code = F.when(semi > 0, F.trim(F.substring(v, semi + 1, 20)).try_cast("int"))
    spindle = d.status_spindle_field(v)
    fn = F.instr(v, ",FN")

    def only(name, c):
        return F.when(t == name, c)

    return {
        "monitor_diameter": only(d.DIAMETER, F.when(v.rlike(RE_PLAIN_DECIMAL),
                                                    v.try_cast("double") / 1000.0)),
        "monitor_elapsed": only(d.STATUS, elapsed),
        "monitor_phdt": only(d.STATUS, _after(v, "AH", 7).try_cast("int")),
        "monitor_progress": only(d.STATUS, _after(v, "AP", 3).try_cast("int")),
        "spindlefieldraw": only(d.STATUS, spindle),
        "monitor_spindle": only(d.STATUS, d.spindle_mask(spindle)),
        "machine_mode": only(d.STATUS, d.status_mode(v)),
        "alarm_content": only(d.ERROR, content),
        "alarm_alarmcode": only(d.ERROR, code),
        "statuserrorcode": only(d.STATUS, d.status_error_token(v)),
        "monitor_program": only(d.STATUS, F.when(fn > 0, F.substring(v, fn + 3, PROGRAM_WIDTH))),
        "machinestate": only(d.MACHINE_STATE, F.when(v.rlike(RE_PLAIN_INTEGER),
                                                     F.trim(v).try_cast("int"))),
        "monitor_toolno": only(d.TOOLS, d.tools_number(v)),
        "monitor_nu": only(d.TOOLS, d.tools_counter(v)),
    }


def positional_decode(raw: DataFrame) -> DataFrame:
    """Decode the whole tag log by fixed offsets into the 21-column leaf table."""
    base = raw.select(d.machine_code("machine_no").alias("monitor_machineno"),
                      "timestamp_sgt", "timestamp_utc", F.col("status").alias("quality"),
                      "value", "pointname", d.tag_of("pointname").alias("opctag"))
    f = positional_fields()
    return base.select(*[(f[c].alias(c) if c in f else F.col(c)) for c in POSITIONAL_COLUMNS])


def decoder_agreement(raw: DataFrame) -> DataFrame:
    """Rows on which the pattern and positional decoders disagree, tagged by side.

    Both decode the same readings, and what they decode follows from the payload and the tag,
    which are shared columns.  So only readings that are decoded differently can give a row that
    one side lacks, and only those are compared as tables.
    """
    pattern = stored(staged_readings(raw).withColumnRenamed("status", "quality").select(*POSITIONAL_COLUMNS), "readings")
    differing = []
    for tag in KNOWN_TAGS:  # readings of other tags have no decoded fields; one tag at a time keeps generated code small
        fields = positional_fields(tag=F.lit(tag))
        found = pattern.filter((F.col("opctag") == tag) & ~F.struct(*fields).eqNullSafe(F.struct(*fields.values())))
        differing.append(found.withColumn("_positional", F.struct(*[c.alias(name) for name, c in fields.items()])))
    both = stored(reduce(DataFrame.unionByName, differing), "decoded-differently")
    positional = both.withColumns({name: F.col(f"_positional.{name}") for name in fields})
    return equal_tables(both, positional, columns=POSITIONAL_COLUMNS)


def positional_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positional_decode(tag_log(spark, data_dir))


def decoder_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoder_agreement(tag_log(spark, data_dir))
