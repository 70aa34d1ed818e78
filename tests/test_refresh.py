"""Refresh jobs on a three-day timeline built for the test (made-up readings)."""

from __future__ import annotations

import datetime as dt

import pytest

from spindlewise.plans import daily
from spindlewise.plans.cycles import assign_cycles
from spindlewise.plans.daily import DailyProduction, daily_incremental_refresh
from spindlewise.plans.production import production_report_from_staged
from spindlewise.plans.staging import staged_readings
from spindlewise.sources.partitions import day_text
from tests.rows import WORKED_TIMELINE, frame, reading, status
from tests.sqlcheck import normalize


def three_days(spark):
    rows = []
    for day in (1, 2, 3):
        for hhmm, tag, value in WORKED_TIMELINE:
            rows.append(reading(84, f"2024-01-0{day} {hhmm}:00", tag, value))
            rows.append(reading(85, f"2024-01-0{day} {hhmm}:30", tag, value))
    # a cycle running over midnight, and a reading loaded two days late
    rows.append(reading(84, "2024-01-01 23:50:00", "Status", "AP050,MOWORK,FNN.DRL"))
    rows.append(reading(85, "2024-01-02 08:12:00", "Tools", "T1,NU170", delay_s=2 * 86400))
    return frame(spark, rows)


def full_report(raw):
    return normalize(production_report_from_staged(staged_readings(raw), 0).collect())


def test_daily_build_resumes_and_takes_in_late_rows(spark, tmp_path):
    raw, root = three_days(spark), str(tmp_path / "daily")
    late = (raw.timestamp_sgt < dt.datetime(2024, 1, 2)) & raw.value.startswith("T1")
    first_two = raw.filter(~late & (raw.timestamp_sgt < dt.datetime(2024, 1, 3)))
    assert normalize(daily_incremental_refresh(spark, first_two, root).collect()) == full_report(first_two)
    assert normalize(daily_incremental_refresh(spark, raw, root).collect()) == full_report(raw)


def test_a_stopped_step_is_done_again(spark, tmp_path, monkeypatch):
    raw = three_days(spark).filter("machine_no = 84")
    build = DailyProduction(spark, raw, str(tmp_path / "stopped"), days_per_step=1)
    with monkeypatch.context() as patch:
        patch.setattr(DailyProduction, "_replace_carries", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            build.refresh()
    assert normalize(build.refresh().collect()) == full_report(raw)


def test_days_that_gain_and_lose_their_only_cycle(spark, tmp_path):
    def at(time, value, tag="Status"):
        return reading(84, f"2024-01-{time}:00", tag, value)

    root = str(tmp_path / "moved")
    log = [at("01 09:00", status("MOIDLE", 0, "A.DRL")), at("02 10:00", status("MOWORK", 20, "A.DRL")),
           at("02 11:00", "T1,NU50", "Tools"), at("03 08:00", status("MOWORK", 70, "A.DRL")), at("03 09:00", "T1,NU80", "Tools")]
    steps = [log[:1],                                                      # a first day without a cycle
             log,
             [*log, at("01 23:00", status("MOWORK", 10, "A.DRL"))],        # a late reading moves the start to the day before
             [*log[:-1], at("03 09:00", "T1,NU90", "Tools")]]              # it is withdrawn, and another one is corrected
    for rows in steps:
        raw = frame(spark, rows)
        assert normalize(daily_incremental_refresh(spark, raw, root).collect()) == full_report(raw)


def test_only_readings_that_may_be_a_days_last_are_sorted(spark):
    raw = three_days(spark)
    readings = staged_readings(raw).select(*daily.READING).withColumns({"key": daily._key(), "day": day_text("timestamp_sgt")})
    summaries = daily._day_summaries(readings, assign_cycles(daily._progress(readings), 0))
    plan = summaries._jdf.queryExecution().optimizedPlan().toString()
    assert "_progress" in plan.split("Aggregate", 1)[1].split("Filter", 1)[1]
    assert {row.progress["row"].timestamp_sgt for row in summaries.filter("key = '084' and day = '2024-01-01'").collect()} \
        == {dt.datetime(2024, 1, 1, 23, 50)}
