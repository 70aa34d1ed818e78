"""The production report kept up to date by local days.

After each day a small carry is stored for every machine: its last progress, counter and mode
readings and its first coded alarm.  Put before the readings of later days they stand for the
whole history, so a step computes the report from the day's readings and those of the cycle
that was still open.

Days are cut by the local clock, but cycles follow UTC, and some clocks are wrong.  The end of
a day is therefore a sound place to start from only if every later reading is also later in
UTC.  A machine starts again from its last sound place before all that has changed.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.operators.sequence import plan_chunk_seconds
from spindlewise.plans.alarms import alarm_report
from spindlewise.plans.common import MACHINE, SGT_ORDER, UTC_ORDER, ordered_by
from spindlewise.plans.cycles import assign_cycles, counter_deltas, summarize_cycles
from spindlewise.plans.production import PRODUCTION_COLUMNS, production_report, production_report_from_staged
from spindlewise.plans.refresh import PRODUCTION_TAGS, state_root
from spindlewise.plans.staging import staged_readings
from spindlewise.session import shared_dir
from spindlewise.sources.partitions import PartitionedTable, day_text
from spindlewise.sources.tables import stored, tag_log

READING = [MACHINE, *UTC_ORDER, "opctag", "monitor_progress", "monitor_program", "monitor_nu",
           "machine_mode", "alarm_alarmcode", "alarm_content"]
# Days whose carries are searched for a sound place; beyond them a machine starts from its first reading.
LOOKBACK_DAYS = 14
DAYS_PER_STEP = 7
LAST = ["progress", "counter", "mode"]


def _key(machine: str = MACHINE) -> Column:
    """The machine as a join key that is never NULL."""
    return F.coalesce(F.col(machine), F.lit("none"))


def _fingerprint(columns: list[str]) -> Column:
    """Count and hash sum of rows, the same for any order of them."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))


def _progress(readings: DataFrame) -> DataFrame:
    """The readings that make up cycles, before they are numbered."""
    return readings.filter((F.col("opctag") == d.STATUS) & F.col("monitor_progress").isNotNull()) \
        .select(MACHINE, *UTC_ORDER, "monitor_progress", "monitor_program", "key", "day")


def _day_summaries(readings: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per machine and day: the readings that later days need, and where its last cycles began.

    The times of those readings are found first, by an aggregation that holds only numbers, so
    that just the readings of these times are sorted.
    """
    row, tag = F.struct(*READING), F.col("opctag")
    in_progress = (tag == d.STATUS) & F.col("monitor_progress").isNotNull()
    wanted = {"progress": (in_progress, ordered_by(UTC_ORDER, "monitor_progress")),
              "counter": ((tag == d.TOOLS) & (F.col("monitor_nu") > 0), ordered_by(UTC_ORDER, "monitor_nu")),
              "mode": ((tag == d.STATUS) & F.col("machine_mode").isNotNull(), ordered_by(SGT_ORDER, "machine_mode")),
              "alarm": ((tag == d.ERROR) & F.col("alarm_alarmcode").isNotNull(), ["timestamp_sgt"])}
    best = {name: F.min if name == "alarm" else F.max for name in wanted}
    times = stored(readings.groupBy("key", "day").agg(
        F.min("timestamp_utc").alias("first_utc"), F.max("timestamp_utc").alias("last_utc"),
        *[best[name](F.when(holds, F.col(order[0]))).alias(f"_{name}") for name, (holds, order) in wanted.items()]), "day-times")
    at_time = {name: holds & F.col(order[0]).eqNullSafe(F.col(f"_{name}")) for name, (holds, order) in wanted.items()}
    found = readings.join(times.drop("first_utc", "last_utc"), ["key", "day"]).filter(reduce(Column.__or__, at_time.values())).select(
        "key", "day", *[F.when(at_time[name], F.struct(F.struct(*order).alias("at"), row.alias("row"))).alias(name)
                        for name, (_, order) in wanted.items()])
    # cycle numbers rise with the readings, so a day's last reading has its greatest number
    in_day = numbered.select("key", "day", "production_cycle_id").distinct()
    began = in_day.filter("production_cycle_id > 0").groupBy("key", "production_cycle_id").agg(F.min("day").alias("began"))
    cycles = in_day.join(began, ["key", "production_cycle_id"], "left").select(
        "key", "day", "began", F.struct("production_cycle_id", "began").alias("cycle"))
    return found.unionByName(times.select("key", "day", "first_utc", "last_utc"), allowMissingColumns=True) \
        .unionByName(cycles, allowMissingColumns=True).groupBy("key", "day").agg(
            *[best[name](name).alias(name) for name in wanted],
            F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"),
            F.max("cycle").alias("cycle"), F.max("began").alias("began"))


class DailyProduction:
    """The report, the readings and the carries of one stored production table.

    New days are processed in steps of up to `days_per_step`, which speeds up a first build.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, root: str, days_per_step: int = DAYS_PER_STEP):
        self.spark, self.raw, self.days_per_step = spark, raw, days_per_step
        shared_dir(spark)
        self.width = plan_chunk_seconds(raw.select(d.machine_code("machine_no").alias(MACHINE), "timestamp_utc"),
                                        [MACHINE], "timestamp_utc")
        database = "daily_" + hashlib.sha1(root.encode()).hexdigest()[:12]
        readings = self._decoded(raw.limit(0))
        report = production_report_from_staged(readings, 0).withColumn("day", F.lit(""))
        carries = _day_summaries(readings, assign_cycles(_progress(readings), 0)).withColumns({"mark": F.lit(""), "open_from": F.lit("")})

        def table(name: str, like: DataFrame) -> PartitionedTable:
            return PartitionedTable(spark, f"{database}.{name}", f"{root}/{name}", like.schema, "day")

        self.readings, self.report = table("readings", readings), table("report", report)
        self.carries = table("carries", carries.drop("cycle", "began"))
        self.finished = table("finished_days", spark.createDataFrame([], "mark string, day string"))

    def _decoded(self, raw: DataFrame) -> DataFrame:
        return staged_readings(raw, PRODUCTION_TAGS).select(*READING) \
            .withColumns({"key": _key(), "day": day_text("timestamp_sgt")})

    def refresh(self) -> DataFrame:
        """Process every local day whose rows are new or have changed, oldest first."""
        days = self.raw.filter(F.col("timestamp_sgt").isNotNull()).groupBy(day_text("timestamp_sgt").alias("day")) \
            .agg(_fingerprint(self.raw.columns).alias("mark"))
        marks, done = dict(days.collect()), {row.day: row.mark for row in self.finished.read().collect()}
        steps: list[list[str]] = []
        for day in sorted(day for day in marks.keys() | done.keys() if marks.get(day) != done.get(day)):
            follows = steps and not any(steps[-1][0] < known < day for known in done)
            if follows and len(steps[-1]) < self.days_per_step:
                steps[-1].append(day)
            else:
                steps.append([day])
        for days in steps:
            self.step(days)
            now = [(marks[day], day) for day in days if day in marks]
            self.finished.replace(self.spark.createDataFrame(now, "mark string, day string"), days)
        return self.report.read().select(*PRODUCTION_COLUMNS)

    def step(self, days: list[str]) -> None:
        """Bring the report up to date with the rows that the log has for some consecutive days.

        The carries are replaced last.  They record which readings they follow from, so a step
        that was stopped is done again, and one that was not changes nothing.
        """
        start, end = F.lit(days[0]).cast("timestamp_ntz"), F.timestamp_add("DAY", F.lit(1), F.lit(days[-1]).cast("timestamp_ntz"))
        in_days = (F.col("timestamp_sgt") >= start) & (F.col("timestamp_sgt") < end)
        self.readings.replace(self._decoded(self.raw.filter(in_days)), days)
        places = stored(self._places(days), "places")
        first = places.agg(F.count(F.lit(1)).alias("n"), F.min(F.coalesce("place.day", F.lit(""))).alias("day")).first()
        if not first.n:
            return
        later = self.readings.read().filter(F.col("day") > first.day).join(places, "key") \
            .filter(F.col("place").isNull() | (F.col("day") > F.col("place.day"))).select(*READING, "key", "day")
        seeds = places.select("key", "place.day", F.explode(F.array(*[F.col(f"place.{name}.row") for name in [*LAST, "alarm"]]))
                              .alias("row")).filter(F.col("row").isNotNull()).select("row.*", "key", "day")
        readings = seeds.unionByName(later).checkpoint()
        numbered = assign_cycles(_progress(readings), self.width).checkpoint()
        self._replace_report(readings, numbered, places, first.day)
        self._replace_carries(readings, numbered, places, first.day, days)

    def _places(self, days: list[str]) -> DataFrame:
        """For each machine whose readings of the days have changed, the carry to start from."""
        now = self.readings.read().filter(F.col("day").isin(days)).groupBy("key", "day").agg(
            _fingerprint(READING).alias("mark"), F.min("timestamp_utc").alias("first_utc"))
        then = self.carries.read().filter(F.col("day").isin(days)).select(
            "key", "day", F.col("mark").alias("old"), F.col("first_utc").alias("old_utc"))
        changed = now.join(then, ["key", "day"], "full").filter(~F.col("mark").eqNullSafe(F.col("old"))) \
            .groupBy("key").agg(F.least(F.min("first_utc"), F.min("old_utc")).alias("changed_utc"))
        searched = [known for known in self.carries.values() if known < days[0]][-LOOKBACK_DAYS:]
        carries = self.carries.read().filter(F.col("day") >= (searched[0] if searched else days[0])).join(changed, "key")
        behind = Window.partitionBy("key").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
        sound = carries.withColumn("_next", F.least(F.min("first_utc").over(behind), "changed_utc")) \
            .filter((F.col("day") < days[0]) & (F.col("last_utc") < F.col("_next")))
        latest = F.max(F.struct("day", "open_from")).over(Window.partitionBy("key"))
        before = sound.withColumn("_latest", latest).filter(
            F.col("_latest.open_from").isNull() | (F.col("day") < F.col("_latest.open_from")))
        place = F.max_by(F.struct("day", *LAST, "alarm", "last_utc", "open_from"), "day")
        return changed.select("key").join(before.groupBy("key").agg(place.alias("place")), "key", "left")

    def _replace_report(self, readings: DataFrame, numbered: DataFrame, places: DataFrame, first: str) -> None:
        """Store the report rows of the machines' new cycles; write only days that differ."""
        cycles = summarize_cycles(numbered, self.width).checkpoint()
        alarms = alarm_report(readings, self.width).checkpoint()
        report = production_report(cycles, counter_deltas(readings, self.width), alarms, self.width)
        began = places.select("key", F.coalesce("place.day", F.lit("")).alias("_place"))

        def placed(rows: DataFrame) -> DataFrame:
            return rows.withColumns({"key": _key("production_machineno"), "day": day_text("production_day")}) \
                .join(began, "key", "left")

        after = F.coalesce(F.col("day") > F.col("_place"), F.lit(False))
        new = placed(report).filter(after).withColumns({"_new": F.lit(1), "_after": F.lit(True)})
        old = placed(self.report.read().filter(F.col("day") > first).select(*PRODUCTION_COLUMNS)) \
            .withColumns({"_new": F.lit(-1), "_after": after})
        both = new.unionByName(old).checkpoint()
        days = [row.day for row in both.filter("_after").groupBy("day", *PRODUCTION_COLUMNS).agg(F.sum("_new").alias("n"))
                .filter("n <> 0").select("day").distinct().collect()]
        if days:
            self.report.replace(both.filter(F.col("day").isin(days) & ((F.col("_new") == 1) | ~F.col("_after"))), days)

    def _replace_carries(self, readings: DataFrame, numbered: DataFrame, places: DataFrame, first: str,
                         new_days: list[str]) -> None:
        """Store what each day leaves to later ones, for these days and the finished ones after each place."""
        known = self.carries.values()
        marks = readings.groupBy("key", "day").agg(_fingerprint(READING).alias("mark"))
        own = _day_summaries(readings, numbered).join(marks, ["key", "day"]) \
            .join(places.select("key", F.col("place.day").alias("_from")), "key") \
            .filter(F.col("_from").isNull() | (F.col("day") > F.col("_from"))).drop("_from").checkpoint()
        # every day after a machine's place, or from its first reading on
        begins = own.groupBy("key").agg(F.min("day").alias("_begins"))
        possible = F.array(*map(F.lit, sorted({*new_days, *(value for value in known if value > first)})))
        grid = places.join(begins, "key", "left").withColumn("day", F.explode(possible)).filter(
            (F.col("day") > F.col("place.day")) | F.col("place").isNull() &
            (F.col("day") >= F.coalesce("_begins", F.lit(new_days[0])))).drop("_begins").checkpoint()
        days = [row.day for row in grid.select("day").distinct().collect()]
        so_far = Window.partitionBy("key").orderBy("day")

        def running(name: str, best=F.max) -> Column:
            pick = F.greatest if best is F.max else F.least
            return pick(F.col(f"place.{name}"), best(name).over(so_far)).alias(name)

        # a cycle that began before the place is the one that was open there
        began, cycle = F.max("began").over(so_far), F.max("cycle").over(so_far)["began"]
        true_start = lambda start: F.when(start > F.coalesce("place.day", F.lit("")), start).otherwise(F.col("place.open_from"))
        fresh = grid.join(own, ["key", "day"], "left").select(
            "key", "day", *[running(name) for name in [*LAST, "last_utc"]], running("alarm", F.min), "first_utc", "mark",
            F.coalesce(F.least(true_start(began), true_start(cycle)), F.col("place.open_from")).alias("open_from"))
        # machines that did not change keep their carries, and new days take over the one of the day before
        stored = self.carries.read()
        kept, added = stored.filter(F.col("day").isin(days)), [value for value in new_days if value not in known]
        if added:
            before = max((value for value in known if value < added[0]), default="")
            kept = kept.unionByName(stored.filter(F.col("day") == before).withColumns({
                "day": F.explode(F.array(*map(F.lit, added))), "mark": F.lit(None).cast("string"),
                "first_utc": F.lit(None).cast("timestamp_ntz")}))
        kept = kept.join(grid.select("key", "day"), ["key", "day"], "left_anti")
        self.carries.replace(kept.unionByName(fresh), [*days, *added])


def daily_incremental_refresh(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Build the production report below `root` day by day, or bring it up to date.

    The result equals the report over all of `raw`.  A run that was stopped goes on with the
    first day that it had not finished; later runs process new days and days that have
    changed.  Readings without a local time belong to no day and to no cycle.
    """
    return DailyProduction(spark, raw, root).refresh()


def daily_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_incremental_refresh(spark, tag_log(spark, data_dir),
                                     state_root(spark, "daily_incremental_refresh", data_dir))
