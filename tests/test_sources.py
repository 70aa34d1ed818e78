"""Publishing and chunk planning settings."""

from __future__ import annotations

from spindlewise.operators.sequence import CHUNK_SECONDS_CONF, plan_chunk_seconds
from spindlewise.sources.tables import current_version, path_exists, publish_table, publish_version


def test_publish_replaces_and_counts(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.range(10).withColumnRenamed("id", "x")
    assert not path_exists(spark, target)
    assert publish_table(df, target) == 10
    assert publish_table(df.filter("x < 4"), target) == 4
    assert spark.read.parquet(target).count() == 4


def test_publish_partitioned(spark, tmp_path):
    target = str(tmp_path / "p")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, None)],
                               "x int, d string").selectExpr("x", "cast(d as date) as d")
    assert publish_table(df, target, ["d"]) == 3
    back = spark.read.schema(df.schema).parquet(target)
    assert sorted((r.x, str(r.d)) for r in back.collect()) == \
        [(1, "2024-01-01"), (2, "2024-01-02"), (3, "None")]


def test_versions_leave_earlier_results_readable(spark, tmp_path):
    root = str(tmp_path / "v")
    assert current_version(spark, root) is None
    first = spark.read.parquet(publish_version(spark.range(10), root))
    second = publish_version(spark.range(4), root)
    spark.range(99).write.parquet(f"{root}/versions/99999999999999999999-stopped")  # no marker yet
    assert current_version(spark, root) == second
    assert first.count() == 10 and spark.read.parquet(second).count() == 4


def test_chunk_width_setting_overrides_planning(spark):
    df = spark.createDataFrame([("a", 1)], "k string, t long")
    spark.conf.set(CHUNK_SECONDS_CONF, "123")
    try:
        assert plan_chunk_seconds(df, ["k"], "t") == 123
    finally:
        spark.conf.unset(CHUNK_SECONDS_CONF)
    assert plan_chunk_seconds(df, ["k"], "t") == 0
