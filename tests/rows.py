"""Small hand-built tag log rows for unit tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from spindlewise.sources.tables import TAG_LOG_SCHEMA

UTC = dt.timezone.utc


def status(mode: str, progress: int, program: str, elapsed: int = 0, hits: int = 0) -> str:
    h, m, s = elapsed // 3600, elapsed % 3600 // 60, elapsed % 60
    return (f"AR{h:02d}:{m:02d}:{s:02d},AH{hits:07d},AP{progress:03d},ZS00111101,"
            f"{mode},EC0000,FN{program}")


def reading(machine, local: str, tag: str, value, quality=192, delay_s: int = 30):
    sgt = dt.datetime.fromisoformat(local)
    utc = sgt - dt.timedelta(hours=8)
    point = None if tag is None else f"B1.nc{machine:03d}.{tag}" if machine is not None else f"B1.ncX.{tag}"
    loaded = (utc + dt.timedelta(seconds=delay_s)).replace(tzinfo=UTC)
    return (machine, utc, sgt, quality, value, point, loaded)


def frame(spark, rows):
    return spark.createDataFrame(rows, TAG_LOG_SCHEMA)


# Machine 084 on 2024-01-01, local times.
WORKED_TIMELINE = [
    ("07:50", "Status", status("MOIDLE", 0, "A.DRL")),
    ("08:00", "Status", status("MOWORK", 10, "A.DRL")),
    ("08:01", "Tools", "T3,NU100"),
    ("08:05", "Tools", "T3,NU160"),
    ("08:09", "Error", "A.DRL * Drill broken;42"),
    ("08:10", "Status", status("MOALAM", 40, "A.DRL")),
    ("08:20", "Status", status("MOWORK", 60, "A.DRL")),
    ("08:25", "Tools", "T4,NU0"),
    ("08:35", "Tools", "T4,NU200"),
    ("08:40", "Status", status("MOWAIT", 100, "A.DRL")),
    ("08:50", "Status", status("MOWAIT", 0, "A.DRL")),
    ("09:00", "Status", status("MOWORK", 5, "B.DRL")),
    ("09:02", "Diameter", "350"),
    ("09:05", "Tools", "T5,NU50"),
    ("09:10", "Status", status("MOIDLE", 0, "B.DRL")),
    ("09:20", "Status", status("MOWORK", 30, "C.DRL", elapsed=100, hits=1000)),
]
# as-of instant: 09:45 local
WORKED_AS_OF = "2024-01-01 01:45:00"


def worked_rows():
    return [reading(84, f"2024-01-01 {t}:00", tag, v) for t, tag, v in WORKED_TIMELINE]
