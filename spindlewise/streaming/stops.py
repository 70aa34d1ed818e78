"""Alerts on machines that stand stopped for too long, kept right as late readings arrive.

Spark's state store keeps the mode readings of each machine in slots of a few hours, so a busy
machine is spread over many tasks and a batch rewrites each slot that it has readings of once.
The published table says of each slot how it begins and ends and which stops may be long;
`long_stops` puts the slots of a machine together.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from spindlewise.functions import decode as d
from spindlewise.functions import durations as du
from spindlewise.plans.common import DEFAULT_AS_OF, MACHINE, local_now
from spindlewise.plans.monitoring import utc_micros
from spindlewise.plans.staging import staged_readings
from spindlewise.sources.partitions import PartitionedTable, day_text
from spindlewise.streaming.jobs import _run, read_landed

LIMIT_SECONDS = 1800
# Width of a slot: one task holds a machine's readings of one slot in memory at a time.
SLOT_MICROS = 6 * 3_600_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

READINGS = "sgt array<bigint>, utc array<bigint>, value array<string>, stopped array<boolean>, code array<string>"
STOPS = "array<struct<start: bigint, code: string, end: bigint, leads: boolean>>"
SLOTS = f"{MACHINE} string, slot bigint, ends_stopped boolean, first_other bigint, stops {STOPS}"


class LongStops(StatefulProcessor):
    """Per machine and slot: whether its last reading is a stop, when its first other reading was,
    and the stops that begin in it.

    Stops without an end in the slot are given whatever their length, the others only if they
    are longer than the limit.  One that `leads` the slot is a stop of its own only if the
    slot before does not end stopped.
    """

    def __init__(self, limit_seconds: float):
        self.limit = limit_seconds * 1e6

    def init(self, handle) -> None:
        self.readings = handle.getValueState("readings", READINGS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self.readings.get()
        found = {(sgt, utc, value): (stopped, code) for sgt, utc, value, stopped, code in zip(*stored)} if stored else {}
        before = len(found)
        for r in rows:
            found[r.sgt, r.utc, r.value] = (r.stopped, r.code)
        if len(found) == before:
            return
        ordered = [(*place, *found[place]) for place in sorted(found)]
        self.readings.update(tuple(map(list, zip(*ordered))))
        yield Row(**{MACHINE: key[0], "slot": key[1], "ends_stopped": ordered[-1][3],
                     "first_other": next((r[0] for r in ordered if not r[3]), None), "stops": self._stops(ordered)})

    def _stops(self, ordered: list[tuple]) -> list[tuple]:
        stops, start = [], None
        for at, (sgt, _, _, stopped, code) in enumerate(ordered):
            if stopped and start is None:
                start = (sgt, code, at == 0)
            elif not stopped and start is not None:
                if sgt - start[0] > self.limit:
                    stops.append((start[0], start[1], sgt, start[2]))
                start = None
        if start is not None:
            stops.append((start[0], start[1], None, start[2]))
        return stops


def _local(micros: str) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01").cast("timestamp_ntz"))


def _replace_slots(batch: DataFrame, table: PartitionedTable) -> None:
    """Let the slots of `batch` take the place of the stored ones."""
    changed = batch.withColumn("day", day_text(_local("slot"))).checkpoint()
    days = [row[0] for row in changed.select("day").distinct().collect()]
    redone = changed.select(F.col(MACHINE).alias("_m"), F.col("slot").alias("_s"))
    kept = table.read().filter(F.col("day").isin(days)).join(
        redone, F.col(MACHINE).eqNullSafe(F.col("_m")) & (F.col("slot") == F.col("_s")), "left_anti")
    table.replace(kept.unionByName(changed).hint("rebalance", "day"))


def stream_long_stops(spark: SparkSession, source_dir: str, table: str, root: str, checkpoint: str,
                      limit_seconds: float = LIMIT_SECONDS, files_per_batch: int | None = None,
                      available_now: bool = True, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Keep the catalog table `table`, with files below `root`, of the slots and their long or open stops.

    A stop is an unbroken run of stopping modes, up to the next reading of any other mode.  Late
    readings lengthen, split or remove stops as if all had come in time order.  Read the
    table with `long_stops`, which knows how long the open stops have lasted.
    """
    modes = staged_readings(read_landed(spark, source_dir, files_per_batch), (d.STATUS,)) \
        .filter(F.col("machine_mode").isNotNull()).select(
            MACHINE, utc_micros("timestamp_sgt").alias("sgt"), utc_micros("timestamp_utc").alias("utc"), "value",
            F.col("machine_mode").isin(*d.STOPPING_MODES).alias("stopped"), F.col("statuserrorcode").alias("code"))
    in_slots = modes.withColumn("slot", F.col("sgt") - F.pmod("sgt", F.lit(SLOT_MICROS)))
    slots = in_slots.groupBy(MACHINE, "slot").transformWithState(
        LongStops(limit_seconds), outputStructType=SLOTS, outputMode="Update", timeMode="None")
    alerts = PartitionedTable(spark, table, root, T.StructType.fromDDL(f"{SLOTS}, day string"), "day")
    writer = slots.writeStream.outputMode("update").foreachBatch(lambda batch, epoch_id: _replace_slots(batch, alerts)) \
        .option("checkpointLocation", checkpoint)
    # Only this state store serves stateful processors; a query keeps the one that it started with.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return _run(writer, available_now, trigger_interval)
    finally:
        spark.conf.set(PROVIDER, before)


def long_stops(spark: SparkSession, table: str, limit_seconds: float = LIMIT_SECONDS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stops longer than the limit at the UTC instant `as_of`; those without an end are still going on.

    The limit must not be below the one that the stream was started with.
    """
    in_order = Window.partitionBy(MACHINE).orderBy("slot")
    later = Window.partitionBy(MACHINE).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    stops = spark.table(table).select(
        MACHINE, F.coalesce(F.lag("ends_stopped").over(in_order), F.lit(False)).alias("_goes_on"),
        F.min("first_other").over(later).alias("_next_other"), "stops") \
        .select(MACHINE, "_goes_on", "_next_other", F.inline("stops")).filter(~(F.col("leads") & F.col("_goes_on"))) \
        .withColumn("end", F.coalesce("end", "_next_other")) \
        .select(MACHINE, _local("start").alias("stop_start"), F.col("code").alias("statuserrorcode"), _local("end").alias("stop_end"))
    lasted = du.micros_between("stop_start", F.coalesce("stop_end", local_now(as_of)))
    return stops.withColumn("stop_s", lasted / 1e6) \
        .filter(F.col("stop_s") > limit_seconds)
