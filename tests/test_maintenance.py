"""Stops, tool mountings, forecasts and overlaps of one machine, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from spindlewise.plans.alarms import alarm_report
from spindlewise.plans.cycles import production_cycles
from spindlewise.plans.downtime import alarm_code_matrix, cycle_alarm_overlap
from spindlewise.plans.maintenance import forecast_backtest, machine_reliability, tool_life_report
from spindlewise.plans.staging import staged_readings
from tests.rows import frame, reading, status, worked_rows

WIDTHS = pytest.mark.parametrize("width", [0, 600], ids=["one-chunk", "ten-minute-chunks"])


def day(rows, machine=84):
    return [reading(machine, f"2024-01-01 {time}:00", tag, value) for time, tag, value in rows]


def t(hhmm, hours=0):
    return dt.datetime.fromisoformat(f"2024-01-01 {hhmm}:00") - dt.timedelta(hours=hours)


@WIDTHS
def test_a_stop_ends_with_work_and_the_last_one_is_still_open(spark, width):
    rows = day([(at, "Status", status(mode, 10, "A")) for at, mode in [
        ("08:00", "MOWORK"), ("08:10", "MOSTOP"), ("08:15", "MOALAM"), ("08:30", "MOWORK"),
        ("08:40", "MOALAM"), ("08:40", "MOWAIT"), ("09:00", "MOSTOP"), ("09:30", "MOALAM")]])
    rows += day([("08:00", "Status", status("MOSTOP", 10, "A"))], machine=None)
    got = {r[0]: tuple(r)[1:] for r in machine_reliability(
        staged_readings(frame(spark, rows + rows)), width).collect()}
    assert got == {"084": (2, 1200.0, 1200.0, 600.0, 600.0), None: (0, 0.0, 0.0, None, None)}


@WIDTHS
def test_a_mounting_begins_when_the_tool_changes_or_its_counter_falls(spark, width):
    rows = day([("08:00", "Tools", "T1,NU100"), ("08:10", "Tools", "T1,NU160"), ("08:15", "Diameter", "350"),
                ("08:20", "Tools", "T2,NU170"), ("08:20", "Diameter", "400"), ("08:20", "Diameter", "300"),
                ("08:25", "Diameter", "0"), ("08:30", "Tools", "T2,NU30"), ("08:35", "Tools", "T3,NU0")])
    got = sorted(tuple(r)[1:] for r in tool_life_report(
        staged_readings(frame(spark, rows + rows)), width).collect())
    assert got == [
        (1, 1, t("08:00", 8), t("08:10", 8), t("08:20", 8), 160, 60, 0.35),
        (2, 2, t("08:20", 8), t("08:20", 8), t("08:30", 8), 170, 0, 0.4),
        (3, 2, t("08:30", 8), t("08:30", 8), None, 30, 0, None)]


@WIDTHS
def test_forecasts_are_held_against_the_first_reading_at_100_percent(spark, width):
    rows = day([("08:00", "Status", status("MOWORK", 10, "A", elapsed=60)),    # 540 s left, really 1200
                ("08:05", "Status", status("MOWORK", 15, "A", elapsed=360)),   # 2040 s left, really 900
                ("08:10", "Status", status("MOWORK", 50, "A", elapsed=660)),   # 660 s left, really 600
                ("08:20", "Status", status("MOWORK", 100, "A", elapsed=1200)),
                ("08:30", "Status", status("MOIDLE", 0, "A")),
                ("08:40", "Status", status("MOWORK", 20, "B", elapsed=60))])   # never finished
    got = sorted(tuple(r)[1:] for r in forecast_backtest(staged_readings(frame(spark, rows)), width).collect())
    assert got == [(1, 2, 240.0, 900.0), (5, 1, 60.0, 60.0)]


@WIDTHS
def test_segments_are_split_where_cycles_end(spark, width):
    staged = staged_readings(frame(spark, worked_rows()))
    alarms = alarm_report(staged, width)
    got = sorted((r.production_cycle_id, r.alarm_start, r.overlap_start, r.overlap_end, r.overlap_s)
                 for r in cycle_alarm_overlap(production_cycles(staged, width), alarms, width).collect())
    assert got == [
        (1, t("08:10"), t("08:10"), t("08:40"), 1800), (1, t("08:40"), t("08:40"), t("09:00"), 1200),
        (2, t("08:40"), t("09:00"), t("09:10"), 600), (2, t("09:10"), t("09:10"), t("09:20"), 600),
        (3, t("09:10"), t("09:20"), None, None)]
    assert [r.asDict() for r in alarm_code_matrix(alarms).collect()] == [{"machine_code": "084", "code_42": 3}]


def test_no_readings(spark):
    staged = staged_readings(frame(spark, []))
    for report in (machine_reliability, tool_life_report, forecast_backtest):
        assert report(staged, 0).count() == 0
    assert alarm_code_matrix(alarm_report(staged, 0)).columns == ["machine_code"]
