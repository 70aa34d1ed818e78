"""One machine's morning, worked out by hand, through every report."""

from __future__ import annotations

import datetime as dt

import pytest

from spindlewise.plans.alarms import alarm_report
from spindlewise.plans.cycles import counter_deltas
from spindlewise.plans.staging import staged_readings
from tests.rows import frame, worked_rows


def t(hhmm):
    return dt.datetime.fromisoformat(f"2024-01-01 {hhmm}:00")


def test_downtime_ending_at_any_change(spark):
    staged = staged_readings(frame(spark, worked_rows()))
    rows = sorted(alarm_report(staged, 0, end_at="any_change").collect(), key=lambda r: r.alarm_start)
    assert [(r.alarm_start, r.alarm_end, r.duration_s) for r in rows] == [
        (t("08:10"), t("08:20"), 600), (t("08:40"), t("09:00"), 1200), (t("09:10"), t("09:20"), 600)]
