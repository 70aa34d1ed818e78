"""Streaming jobs over landed tag log files.

Stateless decoding and de-duplication use Spark's own streaming operators
and exactly-once file sinks.  Jobs whose result depends on the order of
readings (cycles, counter increases, the attached alarm) keep their readings
in a stored state table and, per micro-batch, recompute only the machines the
batch touched, replacing those machines' partitions of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spindlewise.functions import decode as d
from spindlewise.operators.reshape import latest_per_key
from spindlewise.plans.alarms import alarm_code_text
from spindlewise.plans.common import (DEFAULT_AS_OF, MACHINE, SGT_ORDER, UTC_ORDER,
                                      machine_sequence)
from spindlewise.plans.cycles import CYCLE_COLUMNS, summarize_cycles
from spindlewise.plans.monitoring import FRESHNESS_LIMIT_MINUTES, utc_micros
from spindlewise.plans.snapshot import live_status_code
from spindlewise.plans.staging import staged_readings, tag_filter
from spindlewise.session import shared_dir
from spindlewise.sources.partitions import PartitionedTable, day_text
from spindlewise.sources.tables import (TAG_LOG_COLUMNS, TAG_LOG_SCHEMA, current_version,
                                        path_exists, publish_version, stored)

READING_KEY = ["machine_no", "timestamp_utc", "pointname"]
LATEST_RANK = ["ingested_at", "value", "status", "timestamp_sgt"]
# Width of per-machine chunks for state recomputation; a day keeps chunks small.
STATE_CHUNK_SECONDS = 86400


def read_landed(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed tag log files of a folder under the declared schema.

    Also makes sure the shared checkpoint folder is configured, which the
    stateful jobs use to cut lineage before rewriting their state.
    """
    shared_dir(spark)
    reader = spark.readStream.schema(TAG_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool, trigger_interval: str) -> StreamingQuery:
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger_interval).start()


# ---- stateless and native stateful jobs --------------------------------------------

def stream_stage_tags(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Decode arriving readings and append them to the staged sink (exactly once)."""
    staged = staged_readings(read_landed(spark, source_dir, files_per_batch))
    writer = (staged.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, trigger_interval)


def stream_alarm_events(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Emit each distinct coded alarm reading once, however late a repeat arrives."""
    errors = read_landed(spark, source_dir, files_per_batch).filter(tag_filter(d.ERROR)).select(
        "machine_no", "timestamp_utc", "timestamp_sgt", "pointname", "value",
        d.error_message("value").alias("alarm_content"),
        d.error_code("value").alias("alarm_alarmcode"))
    events = errors.filter(F.col("alarm_alarmcode").isNotNull()) \
        .dropDuplicates(["machine_no", "timestamp_utc", "pointname", "value"])
    writer = (events.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, trigger_interval)


def _upsert_by_day(batch: DataFrame, table: PartitionedTable) -> None:
    """Upsert tag log rows into a table that is partitioned by UTC day.

    The day follows from the key, so only the days that the batch holds are read and
    replaced.  A batch that was stopped halfway and runs again gives the same rows.
    """
    batch = batch.select(*TAG_LOG_COLUMNS).withColumn("utc_day", day_text("timestamp_utc"))
    touched = [row[0] for row in batch.select("utc_day").distinct().collect()]
    old = table.read().filter(F.col("utc_day").isin(touched))
    table.replace(latest_per_key(old.unionByName(batch), [*READING_KEY, "utc_day"], LATEST_RANK).hint("rebalance", "utc_day"))


def stream_merge_tags(spark: SparkSession, source_dir: str, table: str, root: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Keep one row per reading key, the latest loaded, as readings arrive.

    `table` is a catalog table (`database.table`) whose files lie below `root`.  Its readers see
    each day as it was before a batch or after it, also if the stream stops in between.
    """
    rows = read_landed(spark, source_dir, files_per_batch)
    schema = T.StructType([*TAG_LOG_SCHEMA, T.StructField("utc_day", T.StringType())])
    merged = PartitionedTable(spark, table, root, schema, "utc_day")
    writer = rows.writeStream.foreachBatch(lambda batch, epoch_id: _upsert_by_day(batch, merged)) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger_interval)


def stream_freshness_monitor(spark: SparkSession, source_dir: str, state_table: str,
                             flagged_table: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                             files_per_batch: int | None = None, available_now: bool = True,
                             trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Track each machine's newest reading time and publish silent machines per batch.

    The newest time per machine is a streaming aggregation (Spark keeps it in
    the state store); each batch's updated machines are merged into a small
    state table (one row per machine number) and the flagged list follows from it.
    Both are published as new versions, so a stop at any point leaves the last
    complete ones, and running a batch again gives the same result.
    """
    newest = (read_landed(spark, source_dir, files_per_batch)
              .groupBy(d.machine_code("machine_no").alias(MACHINE))
              .agg(F.max("timestamp_utc").alias("timestamp_utc")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        stored = current_version(s, state_table)
        if stored:
            batch = s.read.parquet(stored).unionByName(batch).groupBy(MACHINE).agg(
                F.max("timestamp_utc").alias("timestamp_utc"))
        state = s.read.parquet(publish_version(batch, state_table))
        publish_version(_flag(state, as_of), flagged_table)

    writer = (newest.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, trigger_interval)


def _flag(state: DataFrame, as_of: str) -> DataFrame:
    """Machines whose newest reading is more than the freshness limit before `as_of`."""
    lag = (utc_micros(F.lit(as_of).cast("timestamp_ntz")) - utc_micros("timestamp_utc")) / 60e6
    return (state.select(MACHINE, F.col("timestamp_utc").alias("last_reading_utc"),
                         lag.cast("double").alias("lag_minutes"))
            .filter(F.col("lag_minutes") > FRESHNESS_LIMIT_MINUTES))


# ---- jobs recomputing touched machines from stored readings ----------------------------

def _append_state(batch: DataFrame, readings_table: str, epoch_id: int) -> None:
    """Add a micro-batch's readings to the stored state, once per epoch.

    Rows land in partitions (day, epoch) with dynamic overwrite, so a batch
    that Spark re-runs after a failure replaces its own earlier rows.
    """
    (batch.withColumns({"reading_day": F.to_date("timestamp_sgt"), "epoch": F.lit(epoch_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("reading_day", "epoch").parquet(readings_table))


def _hits_from(history: DataFrame, seeds: DataFrame) -> DataFrame:
    """Counter rises of `history` rows, each machine's first row continuing from its seed.

    `seeds` holds the last reading before the recomputed range (or nothing).
    Returns (machine, window_start, hits, day) for the windows of `history`.
    """
    rows = history.select(MACHINE, *SGT_ORDER, "monitor_nu").withColumn("_seed", F.lit(False))
    both = rows.unionByName(seeds.select(MACHINE, *SGT_ORDER, "monitor_nu")
                            .withColumn("_seed", F.lit(True)))
    seq = machine_sequence(SGT_ORDER, "timestamp_sgt", STATE_CHUNK_SECONDS)
    t = seq.finish(seq.neighbours(both, prev={"_prev": "monitor_nu"})).filter(~F.col("_seed"))
    nu, prev = F.col("monitor_nu"), F.col("_prev")
    rise = F.when(prev.isNull() | (nu <= prev), F.lit(0)).otherwise(nu - prev)
    day = F.to_date("timestamp_sgt")
    slot = F.floor(F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), F.col("timestamp_sgt"))
                   / 1800).cast("int")
    start = F.timestamp_add("SECOND", slot * 1800, day.cast("timestamp_ntz"))
    return (t.select(MACHINE, start.alias("window_start"), rise.alias("rise"), day.alias("day"))
            .groupBy(MACHINE, "window_start", "day").agg(F.sum("rise").cast("long").alias("hits")))


def stream_halfhour_hits(spark: SparkSession, source_dir: str, readings_table: str,
                         result_table: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True,
                         trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Counter increases per machine and local half hour, updated as Tools readings arrive.

    Stored state: the Tools readings (partitioned by local day) and each
    machine's last reading per day.  A micro-batch recomputes, per touched
    machine, only the days from the earliest day the batch touches; the
    counter before that day is seeded from the per-day last readings.  The
    result's partitions of those days are replaced whole.
    """
    staged = staged_readings(read_landed(spark, source_dir, files_per_batch), (d.TOOLS,))
    last_table = f"{readings_table}_last_per_day"

    def step(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        tools = batch.filter(F.col("monitor_nu").isNotNull()).select(
            MACHINE, *SGT_ORDER, "monitor_nu").checkpoint()
        cuts = _machine_cuts(tools.withColumn("day", F.to_date("timestamp_sgt")), "day").checkpoint()
        first_cut = cuts.agg(F.min("_cut")).first()[0]
        if first_cut is None:
            return
        _append_state(tools, readings_table, epoch_id)
        history = (s.read.parquet(readings_table)
                   .filter(F.col("reading_day") >= F.lit(first_cut))
                   .join(cuts, _on_machine(), "inner")
                   .filter(F.col("reading_day") >= F.col("_cut"))
                   .drop("_m", "_cut", "epoch"))
        if path_exists(s, last_table):
            before = (s.read.parquet(last_table).join(cuts, _on_machine(), "inner")
                      .filter(F.col("day") < F.col("_cut")))
            seeds = before.groupBy(MACHINE).agg(F.max("last").alias("last")) \
                .select(MACHINE, "last.*")
        else:
            seeds = s.createDataFrame([], history.drop("reading_day").schema)
        result = _hits_from(history.drop("reading_day"), seeds)
        _replace_days(result, result_table, "day", cuts, first_cut)
        last = history.groupBy(MACHINE, F.col("reading_day").alias("day")).agg(
            F.max(F.struct(*SGT_ORDER, "monitor_nu")).alias("last"))
        _replace_days(last, last_table, "day", cuts, first_cut)

    writer = staged.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger_interval)


def _machine_cuts(batch: DataFrame, day_col: str) -> DataFrame:
    return batch.groupBy(MACHINE).agg(F.min(day_col).alias("_cut")) \
        .withColumnRenamed(MACHINE, "_m")


def _on_machine() -> F.Column:
    return F.col(MACHINE).eqNullSafe(F.col("_m"))


def _replace_days(new: DataFrame, table: str, day: str, cuts: DataFrame, first_cut) -> None:
    """Let `new` take the place of each machine's rows from its cut on.

    The table is partitioned by day alone, since a file per machine and day would take longer to
    write than the rows themselves.  Rows of other machines in the same days are written again.
    """
    s = new.sparkSession
    if path_exists(s, table):
        kept = (s.read.parquet(table).filter(F.col(day) >= F.lit(first_cut)).join(
            cuts, _on_machine() & (F.col(day) >= F.col("_cut")), "left_anti"))
        new = new.unionByName(kept)
    (stored(new, "days").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(table))


def _replace_parts(df: DataFrame, table: str, *parts: str) -> None:
    (df.withColumn("machine_part", F.coalesce(F.col(MACHINE), F.lit("none")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("machine_part", *parts).parquet(table))


def stream_production_cycles(spark: SparkSession, source_dir: str, state_dir: str,
                             result_table: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True,
                             trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Production cycles per machine, maintained as progress readings arrive.

    Stored state, per machine and UTC day: the progress readings with their
    cycle id, the day's last reading, and per-cycle partial aggregates
    (earliest local time, greatest program).  A micro-batch recomputes cycle
    ids only from the earliest UTC day it touches, seeded with the last
    reading before that day (its progress and cycle id), then rebuilds the
    touched machines' cycles from the partial aggregates, which are far
    fewer than readings.  Late readings can therefore reopen or renumber
    cycles exactly as a full rebuild would.
    """
    staged = staged_readings(read_landed(spark, source_dir, files_per_batch), (d.STATUS,))
    readings_t, last_t, partial_t = (f"{state_dir}/{n}" for n in ("readings", "day_last",
                                                                   "partials"))
    cols = [MACHINE, *UTC_ORDER, "monitor_progress", "monitor_program"]

    def step(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        new = (batch.filter(F.col("monitor_progress").isNotNull()).select(*cols)
               .withColumns({"utc_day": F.to_date("timestamp_utc"), "epoch": F.lit(epoch_id)})
               .checkpoint())
        cuts = _machine_cuts(new, "utc_day").checkpoint()
        first_cut = cuts.agg(F.min("_cut")).first()[0]
        if first_cut is None:
            return
        if path_exists(s, readings_t):
            old = (s.read.parquet(readings_t).filter(F.col("utc_day") >= F.lit(first_cut))
                   .join(cuts, _on_machine(), "inner")
                   .filter((F.col("utc_day") >= F.col("_cut")) & (F.col("epoch") != epoch_id))
                   .select(*cols, "utc_day", "epoch"))
            seeds = (s.read.parquet(last_t).join(cuts, _on_machine(), "inner")
                     .filter(F.col("utc_day") < F.col("_cut"))
                     .groupBy(MACHINE).agg(F.max("last").alias("last")).select(MACHINE, "last.*"))
        else:
            old = s.createDataFrame([], new.schema)
            seeds = s.createDataFrame([], f"{MACHINE} string").select(
                MACHINE, *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in cols[1:]],
                F.lit(None).cast("long").alias("production_cycle_id"))
        rows = old.unionByName(new).withColumn("_seed", F.lit(False))
        seed_rows = seeds.withColumns({"utc_day": F.lit(None).cast("date"),
                                       "epoch": F.lit(None).cast("int"), "_seed": F.lit(True)})
        both = rows.withColumn("_offset", F.lit(None).cast("long")).unionByName(
            seed_rows.withColumnRenamed("production_cycle_id", "_offset"))
        seq = machine_sequence(UTC_ORDER, "timestamp_utc", STATE_CHUNK_SECONDS)
        b = seq.neighbours(both, prev={"_prev": "monitor_progress"})
        starts = (~F.col("_seed") & (F.col("monitor_progress") > 0) &
                  (F.col("_prev").isNull() | (F.col("_prev") == 0))).cast("long")
        # the seed counts for all cycles up to it
        b = seq.running(b, "production_cycle_id", F.coalesce("_offset", starts), "sum")
        ids = stored(seq.finish(b).filter(~F.col("_seed"))
                     .select(*cols, "utc_day", "epoch", "production_cycle_id"), "cycle-readings")
        _replace_parts(ids, readings_t, "utc_day")
        last = ids.groupBy(MACHINE, "utc_day").agg(
            F.max(F.struct(*cols[1:], "production_cycle_id")).alias("last"))
        _replace_parts(last, last_t, "utc_day")
        partial = (ids.filter(F.col("production_cycle_id") > 0)
                   .groupBy(MACHINE, "utc_day", "production_cycle_id")
                   .agg(F.min("timestamp_sgt").alias("start"),
                        F.max("monitor_program").alias("program")))
        _replace_parts(partial, partial_t, "utc_day")
        touched = cuts.select("_m")
        per_cycle = (s.read.parquet(partial_t).join(touched, _on_machine(), "left_semi")
                     .groupBy(MACHINE, "production_cycle_id")
                     .agg(F.min("start").alias("timestamp_sgt"),
                          F.max("program").alias("monitor_program")))
        numbered = per_cycle.withColumn("monitor_progress", F.lit(1))
        _replace_parts(summarize_cycles(numbered, STATE_CHUNK_SECONDS), result_table)

    writer = staged.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger_interval)


def stream_fleet_snapshot(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          trigger_interval: str = "5 minutes") -> StreamingQuery:
    """Keep each machine's latest Status reading and latest coded alarm at or before it.

    State per machine: the latest Status reading, and every coded alarm not
    older than the attached one (the attached alarm plus those after the
    latest Status, which a later Status may still make current).  Both are rows
    of one table, published as a new version per batch: a stop at any point leaves
    the last complete state, and running a batch again gives the same one.
    """
    staged = staged_readings(read_landed(spark, source_dir, files_per_batch), (d.STATUS, d.ERROR))

    def step(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        status = batch.filter(F.col("opctag") == d.STATUS).select(
            MACHINE, F.struct("timestamp_sgt", "timestamp_utc", "value", "machine_mode",
                              "monitor_elapsed", "monitor_progress").alias("s"))
        alarms = batch.filter((F.col("opctag") == d.ERROR) &
                              F.col("alarm_alarmcode").isNotNull()).select(
            MACHINE, F.struct("timestamp_sgt", "timestamp_utc", "value", "alarm_alarmcode")
            .alias("a"))
        if current_version(s, state_dir):
            stored_status, stored_alarms = _snapshot_state(s, state_dir)
            status = stored_status.unionByName(status)
            alarms = stored_alarms.unionByName(alarms).distinct()
        latest = status.groupBy(MACHINE).agg(F.max("s").alias("s")).checkpoint()
        j = alarms.join(latest.withColumnRenamed(MACHINE, "_m"),
                        F.col(MACHINE).eqNullSafe(F.col("_m")), "left")
        eligible = F.col("s").isNotNull() & (F.col("a.timestamp_sgt") <= F.col("s.timestamp_sgt"))
        attached = j.filter(eligible).groupBy(MACHINE).agg(F.max("a").alias("a"))
        pending = j.filter(~eligible).select(MACHINE, "a")
        kept = attached.unionByName(pending)
        publish_version(latest.unionByName(kept, allowMissingColumns=True), state_dir)

    writer = staged.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger_interval)


def _snapshot_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored latest Status readings and coded alarms."""
    state = spark.read.parquet(current_version(spark, state_dir))
    return (state.filter(F.col("s").isNotNull()).select(MACHINE, "s"),
            state.filter(F.col("a").isNotNull()).select(MACHINE, "a"))


# ---- reading results -----------------------------------------------------------------

def merged_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*TAG_LOG_COLUMNS)


def freshness_result(spark: SparkSession, flagged_table: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, flagged_table))


def halfhour_hits_result(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(MACHINE, "window_start", "hits")


def cycles_result(spark: SparkSession, table: str) -> DataFrame:
    cols = [c for c in CYCLE_COLUMNS if c not in ("cycle_duration_mins", "cycle_duration_hrs")]
    return spark.read.parquet(table).select(*cols)


def snapshot_result(spark: SparkSession, state_dir: str, roster: DataFrame) -> DataFrame:
    """Roster rows with the stored latest Status reading and attached alarm."""
    status, alarms = _snapshot_state(spark, state_dir)
    joined = alarms.join(status.withColumnRenamed(MACHINE, "_m"),
                         F.col(MACHINE).eqNullSafe(F.col("_m")), "inner")
    attached = (joined.filter(F.col("a.timestamp_sgt") <= F.col("s.timestamp_sgt"))
                .groupBy(MACHINE).agg(F.max("a").alias("a")))
    r = roster.select("machine_code")
    out = r.join(status, r["machine_code"] == status[MACHINE], "left").drop(MACHINE)
    out = out.join(attached, out["machine_code"] == attached[MACHINE], "left").drop(MACHINE)
    code = alarm_code_text(F.col("a.alarm_alarmcode"))
    return out.select(
        "machine_code", F.col("s.timestamp_sgt").alias("status_sgt"),
        F.col("s.machine_mode").alias("machine_mode"),
        live_status_code(F.col("s.machine_mode"), F.col("s.monitor_elapsed"),
                         F.col("s.monitor_progress"), code).alias("monitor_status"),
        code.alias("alarm_code"), F.col("a.timestamp_sgt").alias("alarm_start_sgt"))

