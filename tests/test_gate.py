"""The gate before the raw log, on made-up export files."""

from __future__ import annotations

from spindlewise.sources import gate
from spindlewise.sources.tables import TAG_EXPORT_SCHEMA


def line(i, file, machine="84", value="T1,NU5", local=None):
    local = f"2025-02-27 00:00:{i:02d}" if local is None else local
    return (machine, f"2025-02-26 16:00:{i:02d}", local, "192", value, "B1.nc084.Tools", file)


def judged(spark, rows):
    return {r.source_file: r for r in gate.judge_files(spark.createDataFrame(rows, TAG_EXPORT_SCHEMA)).collect()}


def test_copies_are_found_whatever_the_order_of_their_rows(spark):
    rows = [line(i, "b.csv") for i in range(5)]
    files = rows + [line(i, "c.csv") for i in reversed(range(5))] + [line(i, "a.csv") for i in range(4)]
    files += [line(i, "d.csv") for i in range(5)] + [line(4, "d.csv")]
    out = judged(spark, files)
    assert {name for name, r in out.items() if r.accepted} == {"a.csv", "b.csv", "d.csv"}
    assert out["c.csv"].reason == "copy of b.csv"


def test_missing_text_empty_text_and_other_columns_differ(spark):
    out = judged(spark, [line(1, "a.csv", value=None), line(1, "b.csv", value=""), line(1, "c.csv", value="null"),
                         line(1, "d.csv", value=" "), line(1, "e.csv", value=None)])
    assert [name for name, r in sorted(out.items()) if not r.accepted] == ["e.csv"]


def test_a_share_at_the_limit_passes_and_each_column_counts_alone(spark):
    def file(name, machines, times):
        return [line(i, name, "x" if i < machines else "84", f"{name}{i}", "never" if i >= 20 - times else None)
                for i in range(20)]
    out = judged(spark, file("a.csv", 1, 1) + file("b.csv", 2, 0) + file("c.csv", 0, 2))
    assert {name: r.accepted for name, r in out.items()} == {"a.csv": True, "b.csv": False, "c.csv": False}
    assert (out["a.csv"].null_machine_no, out["c.csv"].null_timestamp_sgt) == (0.05, 0.1)


def test_rows_go_to_one_of_two_tables(spark, tmp_path):
    rows = [line(1, "a.csv"), line(1, "a.csv"), line(1, "b.csv"), line(1, "b.csv"), line(2, "c.csv", machine="")]
    folders = gate.load_accepted(spark.createDataFrame(rows, TAG_EXPORT_SCHEMA), str(tmp_path))
    files = {name: sorted(r.source_file for r in spark.read.parquet(folders[name]).collect()) for name in ("accepted", "held")}
    assert files == {"accepted": ["a.csv", "a.csv"], "held": ["b.csv", "b.csv", "c.csv"]}


def test_no_files_at_all(spark, tmp_path):
    folders = gate.load_accepted(spark.createDataFrame([], TAG_EXPORT_SCHEMA), str(tmp_path))
    assert all(spark.read.parquet(folder).count() == 0 for folder in folders.values())
