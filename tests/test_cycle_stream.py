"""The cycle stream against the batch job, and the passes that it makes over its readings."""

from __future__ import annotations

from spindlewise.operators.sequence import Sequence
from spindlewise.plans.cycles import production_cycles
from spindlewise.plans.staging import staged_readings
from spindlewise.streaming import jobs
from tests.rows import frame, reading, status


def test_late_readings_continue_from_the_seed_in_one_running_pass(spark, tmp_path, monkeypatch):
    # readings made up for the test: cycles over several days, one of them loaded late
    log = [reading(84, f"2024-01-0{day} {hour:02}:00:00", "Status", status("MOWORK", progress, "A.DRL"))
           for day in range(1, 5) for hour, progress in ((1, 0), (2, 30), (5, 0), (6, 10), (9, 80))]
    late = [reading(84, "2024-01-02 07:00:00", "Status", status("MOIDLE", 0, "A.DRL"))]
    passes, running = [], Sequence.running
    monkeypatch.setattr(Sequence, "running", lambda self, *args, **more: passes.append(1) or running(self, *args, **more))
    landing, state, result, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "result", "checkpoint"))
    for rows in (log[:10], log[10:], late):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.stream_production_cycles(spark, landing, state, result, checkpoint)
    assert len(passes) == 3
    got = jobs.cycles_result(spark, result)
    expected = production_cycles(staged_readings(frame(spark, log + late)), 0).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert got.count() == 9
