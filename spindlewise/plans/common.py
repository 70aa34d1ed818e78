"""Shared pieces of the telemetry jobs: ordering rules and chunk planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.operators.sequence import Sequence, plan_chunk_seconds

MACHINE = "monitor_machineno"
DEFAULT_AS_OF = "2025-03-01 00:00:00"
# Local clock offset of the plant (Singapore time, UTC + 8 hours).
LOCAL_OFFSET_HOURS = 8

# Reading order by UTC time; remaining columns only make ties deterministic.
UTC_ORDER = ["timestamp_utc", "value", "ingested_at", "timestamp_sgt", "status", "pointname"]
# Reading order by local time, then UTC time, then payload.
SGT_ORDER = ["timestamp_sgt", "timestamp_utc", "value", "ingested_at", "status", "pointname"]


def ordered_by(order: list[str], field: str) -> list[str]:
    """A reading order in which readings that tie on payload and load time follow `field`."""
    at = order.index("ingested_at") + 1
    return order[:at] + [field] + order[at:]


def with_machine_code(raw: DataFrame) -> DataFrame:
    return raw.withColumn(MACHINE, d.machine_code("machine_no"))


def chunk_seconds_for(df: DataFrame, time_col: str = "timestamp_utc") -> int:
    """Chunk width for per-machine sequences over `df` (a raw or staged table)."""
    key = d.machine_code("machine_no") if "machine_no" in df.columns else F.col(MACHINE)
    return plan_chunk_seconds(df.select(key.alias(MACHINE), time_col), [MACHINE], time_col)


def machine_sequence(order: list[str], time_col: str, chunk_seconds: int) -> Sequence:
    return Sequence(keys=[MACHINE], order=order, time_col=time_col,
                    chunk_seconds=chunk_seconds)


def local_now(as_of: str) -> F.Column:
    """The plant's local wall-clock time at the UTC instant `as_of`."""
    return F.timestamp_add("HOUR", F.lit(LOCAL_OFFSET_HOURS),
                           F.lit(as_of).cast("timestamp_ntz"))
