"""Generated series: consecutive numbers and calendar spines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTS = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
          "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}


def number_series(spark: SparkSession, upper: int, start: int = 1) -> DataFrame:
    """`generated_number` from `start` to `upper`, both included."""
    if upper < 1:
        raise ValueError("upper bound must be positive")
    return spark.range(start, upper + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, part: str, start: str, end: str) -> DataFrame:
    """Column `date_<part>`: one row for each `part` boundary crossed from start to end,
    counted from the start itself, so a part that the end only begins is left out."""
    unit = _PARTS[part]
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    n = spark.range(1).select(F.timestamp_diff(unit, F.date_trunc(part, s), F.date_trunc(part, e)).alias("n")).first()["n"]
    steps = spark.range(0, max(int(n or 0), 0))
    col = F.timestamp_add(unit, F.col("id"), s)
    out = steps.select(col.alias("t")).filter(F.col("t") < e)
    if part in ("day", "week", "month", "quarter", "year"):
        return out.select(F.col("t").cast("date").alias(f"date_{part}"))
    return out.select(F.col("t").alias(f"date_{part}"))
