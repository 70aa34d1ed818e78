"""Quarantine, filled outages and the decoding audit on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from spindlewise.plans.intake import (decode_again, decode_disagreements, feed_decode_audit,
                                      quarantine_reasons, rows_in_gaps)
from spindlewise.plans.monitoring import silent_periods
from spindlewise.plans.staging import staged_readings
from tests.rows import frame, reading, status


def test_one_row_of_a_repeated_reading_is_accepted(spark):
    roster = spark.createDataFrame([(84,), (84,)], "machine_no bigint")
    first = reading(84, "2024-01-01 08:00:00", "Tools", "T1,NU1")
    resent = reading(84, "2024-01-01 08:00:00", "Tools", "T1,NU2", delay_s=90)
    rows = [first, first, resent, resent, reading(92, "2024-01-01 08:00:00", "Tools", None),
            reading(None, "2024-01-01 08:00:00", None, ""), reading(84, "2024-01-01 08:00:00", None, None)]
    got = sorted((r.machine_no or 0, r.value or "", r.reason or "") for r in
                 quarantine_reasons(frame(spark, rows), roster).collect())
    assert got == [(0, "", "null_machine"), (84, "", ""), (84, "T1,NU1", "repeated_reading"),
                   (84, "T1,NU1", "repeated_reading"), (84, "T1,NU2", ""),
                   (84, "T1,NU2", "repeated_reading"), (92, "", "unlisted_machine")]


def test_only_readings_inside_an_outage_are_filled(spark):
    log = frame(spark, [reading(84, f"2024-01-01 {at}:00", "Tools", "T1,NU1")
                        for at in ("08:00", "08:30", "09:30", "10:30")])
    feed = staged_readings(frame(spark, [
        reading(machine, f"2024-01-01 {at}:00", "Tools", "T1,NU1") for machine, at in [
            (84, "07:00"), (84, "08:10"), (84, "08:30"), (84, "09:00"), (84, "09:00"), (84, "09:30"),
            (84, "10:00"), (84, "10:31"), (85, "09:00")]]))
    for width in (0, 600):
        kept = rows_in_gaps(feed, silent_periods(log, width), width)
        assert kept.columns == feed.columns
        assert sorted(f"{r.monitor_machineno} {r.timestamp_sgt:%H:%M}" for r in kept.collect()) == [
            "084 09:00", "084 09:00", "084 10:00"]


def test_fields_that_differ_are_counted_and_listed(spark):
    rows = [reading(84, "2024-01-01 08:00:00", "Status", status("MOWORK", 10, "A", elapsed=60, hits=7))]
    feed = staged_readings(frame(spark, rows * 2)).withColumns({
        "monitor_progress": F.lit(11), "machine_mode": F.lit(None).cast("string"),
        "monitor_diameter": F.lit(float("nan"))})
    both = decode_again(feed)
    got = {r.field_name: tuple(r)[2:] for r in feed_decode_audit(both).collect()}
    assert len(got) == 14 and got["monitor_phdt"] == (2, 2, 0, 0, 0)
    assert got["monitor_progress"] == (2, 0, 0, 0, 2)
    assert got["machine_mode"] == (2, 0, 0, 2, 0)
    assert got["monitor_diameter"] == (2, 0, 2, 0, 0)
    listed = sorted((r.field_name, r.feed_value, r.decoded_value) for r in decode_disagreements(both).distinct().collect())
    assert listed == [("machine_mode", None, "MOWORK"), ("monitor_diameter", "NaN", None),
                      ("monitor_progress", "11", "10")]
