"""Tables that are published only if their rows pass, on made-up rows."""

from __future__ import annotations

from spindlewise.sources.checked import RowCheck, publish_checked
from spindlewise.sources.tables import current_version

PROGRESS = "progress BETWEEN 0 AND 100"


def rows(spark, *values):
    return spark.createDataFrame(list(values), "machine string, progress int")


def test_a_version_with_errors_does_not_replace_the_current_one(spark, tmp_path):
    root, checks = str(tmp_path), {"progress": RowCheck(PROGRESS), "machine": RowCheck("machine IS NOT NULL")}
    good, report = publish_checked(rows(spark, ("084", 5), ("085", None)), root, checks)
    assert good == current_version(spark, root)
    assert [tuple(r) for r in report.collect()] == [("progress", 2, 0, False, False), ("machine", 2, 0, False, False)]
    refused, report = publish_checked(rows(spark, ("084", 101), (None, 7), (None, 8)), root, checks)
    assert refused is None and current_version(spark, root) == good
    assert [tuple(r) for r in report.collect()] == [("progress", 3, 1, True, True), ("machine", 3, 2, True, True)]


def test_filters_and_thresholds_of_single_checks(spark, tmp_path):
    checks = {"one machine": RowCheck(PROGRESS, where="machine = '084'", error_above=1),
              "never an error": RowCheck(PROGRESS, warn_above=2, error_above=None)}
    data = rows(spark, ("084", -1), ("084", 3), ("085", 200), (None, 300))
    folder, report = publish_checked(data, str(tmp_path), checks)
    assert [tuple(r) for r in report.collect()] == [("one machine", 2, 1, True, False), ("never an error", 4, 3, True, False)]
    assert spark.read.parquet(folder).count() == 4


def test_an_empty_table_and_no_checks(spark, tmp_path):
    folder, report = publish_checked(rows(spark), f"{tmp_path}/a", {"progress": RowCheck(PROGRESS)})
    assert folder and [tuple(r) for r in report.collect()] == [("progress", 0, 0, False, False)]
    folder, report = publish_checked(rows(spark, ("084", 1)), f"{tmp_path}/b", {})
    assert folder and report.count() == 0
