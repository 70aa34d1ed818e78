"""Long stops as a stream: readings come late, repeated and out of order (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from spindlewise.streaming import stops
from tests.rows import frame, reading, status

AS_OF = "2024-01-05 00:00:00"
NOW = dt.datetime(2024, 1, 5, 8)


def expected(rows, limit_seconds=1800):
    """The stops over the limit, read off each machine's readings in time order."""
    out = []
    for machine in {r[0] for r in rows}:
        start = None
        for _, _, time, _, value, *_ in sorted({r for r in rows if r[0] == machine}, key=lambda r: (r[2], r[1], r[4])):
            stopped = "MOSTOP" in value or "MOALAM" in value
            if stopped and start is None:
                start = time
            elif not stopped and start is not None:
                out.append((machine, start, time))
                start = None
        if start is not None:
            out.append((machine, start, None))
    return sorted((("none" if m is None else f"{m:03d}", s, str(e), ((e or NOW) - s).total_seconds())
                   for m, s, e in out if ((e or NOW) - s).total_seconds() > limit_seconds))


class Stream:
    def __init__(self, spark, folder, name):
        self.spark, self.folder, self.table, self.rows = spark, folder, f"stop_tests.{name}", []

    def land(self, *rows):
        """Land the rows as one file, run the stream and compare its table with all readings so far."""
        self.rows += rows
        frame(self.spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{self.folder}/landing")
        stops.stream_long_stops(self.spark, f"{self.folder}/landing", self.table, f"{self.folder}/table", f"{self.folder}/checkpoint")
        found = sorted((r.monitor_machineno or "none", r.stop_start, str(r.stop_end), r.stop_s)
                       for r in stops.long_stops(self.spark, self.table, as_of=AS_OF).collect())
        assert found == expected(self.rows)
        return [(start.strftime("%d %H:%M"), end if end == "None" else end[8:16]) for _, start, end, _ in found]


def at(time, mode, machine=84):
    return reading(machine, f"2024-01-{time}:00", "Status", status(mode, 10, "A.DRL"))


def test_late_readings_correct_and_withdraw_alerts(spark, tmp_path):
    stream = Stream(spark, str(tmp_path), "late")
    assert stream.land(at("01 08:00", "MOWORK"), at("01 22:00", "MOSTOP")) == [("01 22:00", "None")]
    # the stop goes on over a day without other readings, and work ends it two days later
    assert stream.land(at("02 12:00", "MOALAM"), at("03 01:00", "MOWORK")) == [("01 22:00", "03 01:00")]
    # work on the day between splits it
    assert stream.land(at("02 11:00", "MOWORK")) == [("01 22:00", "02 11:00"), ("02 12:00", "03 01:00")]
    # a stop of exactly the limit is none, and an earlier reading lengthens the other
    assert stream.land(at("01 22:30", "MOIDLE"), at("02 11:30", "MOSTOP")) == [("02 11:30", "03 01:00")]
    assert stream.land(at("02 11:30", "MOSTOP")) == [("02 11:30", "03 01:00")]


def test_readings_in_any_order_give_the_same_stops(spark, tmp_path):
    rng = random.Random(3)
    modes = ["MOSTOP", "MOALAM", "MOSTOP", "MOWORK"]
    rows = [at(f"0{rng.randint(1, 4)} {rng.randint(0, 23):02d}:{rng.choice([0, 15, 30]):02d}", rng.choice(modes), machine)
            for machine in (84, 85, None) for _ in range(40)]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    stream = Stream(spark, str(tmp_path), "shuffled")
    for first in range(0, len(rows), 35):
        stream.land(*rows[first:first + 35])


class Memory:
    """Stands in for the state of one machine and slot, and counts the readings written to it."""

    def __init__(self):
        self.value, self.written = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value, self.written = value, self.written + len(value[0])


def test_a_busy_slot_is_written_once_per_batch():
    processor, memory, n = stops.LongStops(1800), Memory(), 120_000
    processor.init(memory)
    rows = [Row(sgt=at * 7919 % n * 1000, utc=0, value="", stopped=False, code=None) for at in range(n)]
    assert len(list(processor.handleInputRows(("084", 0), iter(rows), None))) == 1
    assert memory.written == n
    # readings that are sent again change nothing
    assert not list(processor.handleInputRows(("084", 0), iter(rows[:10]), None)) and memory.written == n
