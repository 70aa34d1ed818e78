"""The half-hour hits stream: late readings, and the files that it keeps."""

from __future__ import annotations

from datetime import datetime

from spindlewise.streaming import jobs
from tests.rows import frame, reading


def test_late_readings_replace_only_their_machine_in_a_day(spark, tmp_path):
    # readings made up for the test: two machines on the same days, one reading loaded late
    log = [reading(machine, f"2024-01-0{day} 10:0{minute}:00", "Tools", f"T01,NU{1000 * day + step * minute:06}")
           for machine, step in ((84, 1), (85, 2)) for day in (1, 2) for minute in (0, 5)]
    late = [reading(84, "2024-01-01 23:40:00", "Tools", "T01,NU001500")]
    landing, state, result, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "result", "checkpoint"))
    for rows in (log, late):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.stream_halfhour_hits(spark, landing, state, result, checkpoint)
    got = {tuple(row) for row in jobs.halfhour_hits_result(spark, result).collect()}
    first, second = datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 10)
    assert got == {("084", first, 5), ("084", datetime(2024, 1, 1, 23, 30), 495), ("084", second, 505),
                   ("085", first, 10), ("085", second, 1000)}
    # one folder per day, however many machines there are
    for table in (result, f"{state}_last_per_day"):
        folders = sorted(path.name for path in tmp_path.glob(f"{table.rsplit('/', 1)[-1]}/**/*=*"))
        assert folders == ["day=2024-01-01", "day=2024-01-02"]
