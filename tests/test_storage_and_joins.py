"""Partition replacement, interval joins, whole-table ranks and comparisons, CSV files and databases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spindlewise.operators.checks import compare_tables, recency, time_before
from spindlewise.operators.intervals import overlap_join
from spindlewise.sources import export
from spindlewise.sources.catalog import scan_databases
from spindlewise.sources.partitions import PartitionedTable


def test_a_stop_between_partitions_loses_nothing(spark, tmp_path, monkeypatch):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "n long, day string")

    table = PartitionedTable(spark, "parts_test.numbers", f"{tmp_path}/t", rows((0, "")).schema, "day", keep_seconds=0)
    content = lambda: sorted(tuple(r) for r in spark.table("parts_test.numbers").collect())
    table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_retire", lambda *_: 1 / 0)   # stops after the first partition
        with pytest.raises(ZeroDivisionError):
            table.replace(rows((10, "a"), (20, "b")))
    assert content() == [(1, "a"), (3, "c"), (20, "b")]
    assert table.replace(table.read().filter("day = 'b'").union(rows((11, "a"))), emptied=["b", "c"]) == ["a", "b"]
    assert content() == [(11, "a"), (20, "b")]


def test_overlap_join_finds_every_pair_once(spark):
    rng, base = random.Random(2), dt.datetime(2024, 1, 1)
    at = lambda s: base + dt.timedelta(seconds=s)
    rows = [(rng.choice("xy"), i, at(s), at(s + rng.choice([0, 1, 30, 400, 9000]))) for i, s in
            enumerate(rng.choices(range(5000), k=80))] + [(None, 100, at(0), at(9)), ("x", 101, at(0), None)]
    frame = spark.createDataFrame(rows, "k string, i int, s timestamp_ntz, e timestamp_ntz")
    expected = sorted((a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in rows for b in rows
                      if a[0] and a[0] == b[0] and a[3] and b[3] and max(a[2], b[2]) < min(a[3], b[3]))
    for width in (7, 600, 10 ** 6):
        got = overlap_join(frame, frame, ["k"], "s", "e", width * 1_000_000)
        assert sorted(tuple(r) for r in got.select("i", "other_i", "overlap_start", "overlap_end").collect()) == expected


def test_tables_are_compared_as_sets_with_their_imbalance(spark):
    table = lambda *values: spark.createDataFrame([(v, str(v)) for v in values], "n long, t string")
    counts, extra = compare_tables(table(1, 2, 2, 3, 4, None), table(1, 2, 9, None))
    assert tuple(counts.first()) == (6, 4, 2, 1, 4)
    assert sorted((r.n, r.which_diff) for r in extra.collect()) == [(3, "a_minus_b"), (4, "a_minus_b"), (9, "b_minus_a")]
    assert tuple(compare_tables(table(5, 6), table(6, 5))[0].first()) == (2, 2, 0, 0, 0)


def test_recency_by_calendar_parts(spark):
    newest = spark.createDataFrame([(dt.datetime(2024, 1, 31, 9),)], "t timestamp_ntz")
    assert recency(newest, "t", time_before("2024-02-29 10:00:00", "month", 1)).count() == 0
    assert recency(newest, "t", time_before("2024-02-01 10:00:00", "day", 1)).count() == 1
    assert recency(newest, "t", time_before("2024-02-01 10:00:00", "day", 1), date_only=True).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # made-up export lines
    names = ["monitor_machineno", "timestamp_utc", "timestamp_sgt", "quality", "value", "pointname"]
    line = ["84", "2025-02-26 16:00:00", "2025-02-27 00:00:00", "192", ' a, "b"\r\nc ', "B1.nc084.Status"]
    folder = tmp_path / "csv"
    folder.mkdir()
    quoted = lambda fields: ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    (folder / "a.csv").write_bytes("\n".join([",".join(names), quoted(line), "broken", ""]).encode())
    back = [",".join([*reversed(names), "More"]).upper(), quoted([*reversed(line), "x"]), quoted(line)]
    (folder / "b.csv").write_bytes("\n".join([*back, ""]).encode())
    rows = export.load_export_csv(spark, str(folder), f"{tmp_path}/out").collect()
    assert [(r.machine_no, r.status, r.value, r.pointname) for r in rows] == [(84, 192, line[4], line[5])] * 2
    assert {r.source_file for r in rows} == {"a.csv", "b.csv"}
    files = spark.read.parquet(export.current_version(spark, f"{tmp_path}/out/files"))
    assert sorted(tuple(r) for r in files.collect()) == [("a.csv", 1, 1), ("b.csv", 1, 1)]
    (folder / "c.csv").write_text("value,pointname\n")
    with pytest.raises(ValueError, match="monitor_machineno"):
        export.read_export_csv(spark, str(folder))


def test_tables_of_several_databases(spark):
    for name, column in (("scan_a", "n"), ("scan_b", "m"), ("other", "n")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        for table in ("log", "log_old"):
            spark.range(2).withColumnRenamed("id", column).write.mode("overwrite").saveAsTable(f"{name}.{table}")
    got = scan_databases(spark, "SCAN%", "log%", "%OLD")
    assert got.columns == ["source_relation", "n", "m"]
    assert {(r.source_relation, r.n is None) for r in got.collect()} == {("scan_a.log", False), ("scan_b.log", True)}
    with pytest.raises(ValueError):
        scan_databases(spark, "scan%", "nothing")
