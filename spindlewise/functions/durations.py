"""Duration arithmetic and clock text on timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def rounded_seconds(start, end) -> Column:
    """end - start in whole seconds, rounded half away from zero (NULL if open)."""
    micros = micros_between(start, end).cast("decimal(38,0)")
    return F.round(micros / F.lit(1_000_000), 0).cast("int")


def rounded_ratio(seconds, divisor: int, places: int = 2) -> Column:
    """seconds / divisor as decimal(18, places), rounded half away from zero."""
    return F.round(_c(seconds).cast("decimal(18,0)") / F.lit(divisor), places) \
        .cast(f"decimal(18,{places})")


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", _c(seconds), _c(ts))


def clock_text(seconds) -> Column:
    """Seconds as HH:MM:SS; hours are not wrapped; one leading '-' if negative."""
    s = _c(seconds).cast("long")
    a = F.abs(s)
    body = F.format_string("%02d:%02d:%02d", (a / 3600).cast("long"),
                           ((a % 3600) / 60).cast("long"), a % 60)
    return F.when(s.isNull(), F.lit(None)).when(s < 0, F.concat(F.lit("-"), body)).otherwise(body)
