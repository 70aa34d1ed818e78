"""Export text: CSV round trip under the declared schema, typing rules, per-file ingest."""

from __future__ import annotations

import datetime as dt

from spindlewise.sources import export as ex
from spindlewise.sources.tables import current_version

# Made-up export lines, including malformed fields and a payload holding commas and quotes.
LINES = [
    ("84", "2025-02-26 16:00:24.321", "2025-02-27 00:00:24.321", "192",
     'AR00:01:00,AP010,MOWORK,FNA "x", B.DRL', "B1.nc084.Status"),
    (" 085 ", "2025-02-26 16:01:00", "2025-02-27 00:01:00", "Good", "T1,NU5", "B1.nc085.Tools"),
    ("M84", "26/02/2025 16:03", "2025-02-30 00:03:00", "", "", "B1.nc084.Error"),
    ("99999", "", "2025-02-27 00:04:00.1234567", "64", "n/a", "B1.nc084.Diameter"),
]


def write_csv(path, rows):
    import csv
    with open(path, "w", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(["monitor_machineno", "timestamp_utc", "timestamp_sgt", "quality", "value",
                    "pointname"])
        w.writerows(rows)


def test_csv_round_trip_and_typing(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_csv(folder / "tag_export_20250226_16.csv", LINES)
    text = ex.read_export_csv(spark, str(folder))
    assert [tuple(r)[:6] for r in text.orderBy("timestamp_sgt").collect()] == \
        sorted([tuple(v or None for v in r) for r in LINES], key=lambda r: r[2])
    assert {r.source_file for r in text.collect()} == {"tag_export_20250226_16.csv"}
    typed = {r.pointname: r for r in ex.type_export(text).collect()}
    s = typed["B1.nc084.Status"]
    assert (s.machine_no, s.status, s.value) == (84, 192, 'AR00:01:00,AP010,MOWORK,FNA "x", B.DRL')
    assert s.timestamp_utc == dt.datetime(2025, 2, 26, 16, 0, 24, 321000)
    t = typed["B1.nc085.Tools"]
    assert (t.machine_no, t.status) == (85, None)
    e = typed["B1.nc084.Error"]
    assert (e.machine_no, e.timestamp_utc, e.timestamp_sgt, e.status) == (None, None, None, None)
    m = typed["B1.nc084.Diameter"]
    assert (m.machine_no, m.timestamp_utc, m.timestamp_sgt, m.status) == (None, None, None, 64)


def test_ingest_files_exactly_once(spark, tmp_path):
    rows = [(str(84 + i % 3), f"2025-02-26 16:0{i}:00", f"2025-02-27 00:0{i}:00", "192",
             f"T1,NU{i}", "B1.nc084.Tools", f"file_{i % 3}.csv") for i in range(9)]
    text = spark.createDataFrame(rows, ex.TAG_EXPORT_SCHEMA)
    target, ledger = str(tmp_path / "raw"), str(tmp_path / "ledger")
    first = ex.ingest_files(text.filter("source_file != 'file_2.csv'"), target, ledger)
    assert first == {"rows": 6, "files": 2}
    second = ex.ingest_files(text, target, ledger)
    assert second == {"rows": 3, "files": 1}
    assert ex.ingest_files(text, target, ledger) == {"rows": 0, "files": 0}
    out = ex.read_ingested(spark, target)
    assert out.count() == 9 and out.select("source_file").distinct().count() == 3


def test_merge_counts_inserts_and_replacements(spark, tmp_path):
    from spindlewise.sources.tables import TAG_LOG_SCHEMA
    loaded = dt.datetime(2025, 2, 28, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([
        (84, dt.datetime(2025, 2, 26, 16), dt.datetime(2025, 2, 27, 0), 192, "old", "p.Status", loaded),
    ], TAG_LOG_SCHEMA)
    batch = spark.createDataFrame([
        ("84", "2025-02-26 16:00:00", "2025-02-27 00:00:00", "192", "new", "p.Status", "f.csv"),
        ("85", "2025-02-26 16:00:00", "2025-02-27 00:00:00", "192", "x", "p.Status", "f.csv"),
        ("", "2025-02-26 16:00:00", "2025-02-27 00:00:00", "192", "y", "p.Status", "f.csv"),
    ], ex.TAG_EXPORT_SCHEMA)
    stats = ex.merge_into(raw, batch, str(tmp_path / "merged"))
    assert (stats["rows"], stats["inserted"], stats["replaced"]) == (2, 1, 1)
    again = ex.merge_into(spark.read.parquet(current_version(spark, str(tmp_path / "merged"))), batch,
                          str(tmp_path / "merged2"))
    assert (again["rows"], again["inserted"], again["replaced"]) == (2, 0, 0)
