"""Reports built as catalog tables, the star schema and restated figures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spindlewise.plans.production import production_report_from_staged
from spindlewise.plans.staging import staged_readings
from spindlewise.plans.warehouse import restatement, star_schema, warehouse_refresh
from spindlewise.sources.catalog import point_table
from tests.rows import frame, worked_rows

ROSTER = "machine_code string, machine_no bigint, hall string"


def test_a_second_refresh_replaces_tables_and_keeps_earlier_results_readable(spark):
    staged = staged_readings(frame(spark, worked_rows())).withColumnRenamed("status", "quality")
    staged.createOrReplaceTempView("made_up_feed")
    spark.createDataFrame([("084", 84, "B1")], ROSTER).createOrReplaceTempView("made_up_roster")
    first = warehouse_refresh(spark, "made_up_feed", "made_up_roster", "refresh_test")
    staged.filter(F.col("timestamp_sgt") < "2024-01-01 09:00").createOrReplaceTempView("made_up_feed")
    second = warehouse_refresh(spark, "made_up_feed", "made_up_roster", "refresh_test")
    assert (first.count(), second.count()) == (3, 1)
    assert spark.table("refresh_test.production_report").count() == 1
    assert spark.table("refresh_test.fleet_snapshot").count() == 1


def test_a_table_keeps_its_columns(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a")
    spark.range(3).selectExpr("id AS other").write.parquet(f"{tmp_path}/b")
    assert point_table(spark, "refresh_test.numbers", f"{tmp_path}/a").count() == 3
    with pytest.raises(ValueError):
        point_table(spark, "refresh_test.numbers", f"{tmp_path}/b")
    assert spark.table("refresh_test.numbers").columns == ["id"]


def test_every_fact_has_one_row_in_each_dimension(spark):
    report = production_report_from_staged(staged_readings(frame(spark, worked_rows())), 0)
    report = report.unionByName(report.withColumn("production_machineno", F.lit(None).cast("string"))
                                .withColumn("production_progname", F.lit(None).cast("string")))
    roster = spark.createDataFrame([("084", 84, "B1"), ("060", 60, "B2")], ROSTER)
    facts, machines, programs = star_schema(report, roster)
    assert machines.count() == 3 and programs.count() == 4
    assert facts.join(machines, "machine_key").join(programs, "program_key").count() == facts.count() == 6
    assert {r.hall for r in machines.collect()} == {"B1", "B2", None}


def test_changes_of_reported_days(spark):
    columns = ("production_machineno string, production_day date, production_hitscount int, "
               "production_stoppingtime int")
    first, second, third = (dt.date(2024, 1, d) for d in (1, 2, 3))
    before = spark.createDataFrame([("084", first, 5, 60), (None, first, 1, 0), ("084", second, 9, 0)], columns)
    now = spark.createDataFrame([("084", first, 5, 10), ("084", first, 2, 0), ("085", second, 4, 0),
                                 ("084", third, 1, 1)], columns)
    got = {(r[0], r[1]): tuple(r)[2:] for r in restatement(before, now, F.lit(third)).collect()}
    assert got == {("084", first): (1, 2, 1, 5, 7, 2, 60, 10, -50), (None, first): (1, None, -1, 1, None, -1, 0, None, 0),
                   ("084", second): (1, None, -1, 9, None, -9, 0, None, 0), ("085", second): (None, 1, 1, None, 4, 4, None, 0, 0)}
