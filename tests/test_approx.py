"""Approximate statistics and sampling, checked against exact computations."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from spindlewise.functions import decode as d
from spindlewise.plans import cycles, summaries, tables
from spindlewise.plans.staging import decode_errors, decode_status
from spindlewise.sources.tables import tag_log


def test_approx_distinct_programs(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = summaries.approx_distinct_programs_job(spark, data)
    s = decode_status(tag_log(spark, data)).filter(F.col("monitor_program").isNotNull())
    exact = s.groupBy(d.machine_code("machine_no").alias("monitor_machineno"),
                      F.to_date("timestamp_sgt").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("monitor_program").alias("k"))
    e = exact.withColumnRenamed("monitor_machineno", "m").withColumnRenamed("reading_day", "day")
    cond = F.col("monitor_machineno").eqNullSafe(F.col("m")) & (F.col("reading_day") == F.col("day"))
    j = got.join(e, cond, "full").collect()
    assert all(r.n_readings == r.n for r in j)
    within = [abs(r.approx_programs - r.k) <= math.ceil(0.05 * r.k) for r in j]
    assert sum(within) >= 0.95 * len(within)


def test_approx_cycle_duration_quantiles(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = {r.monitor_machineno: r for r in
           summaries.approx_cycle_duration_quantiles_job(spark, data).collect()}
    durations = {}
    for r in cycles.production_cycles_job(spark, data).filter("cycle_duration_s is not null") \
            .select("monitor_machineno", "cycle_duration_s").collect():
        durations.setdefault(r[0], []).append(r[1])
    assert set(got) == set(durations)
    for m, values in durations.items():
        values.sort()
        n = len(values)
        assert got[m].n_cycles == n
        for q, v in ((0.5, got[m].p50_s), (0.95, got[m].p95_s)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - target) <= slack for rk in ranks), (m, q)


def test_frequent_alarm_codes(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = {r.alarm_alarmcode: r.est_count for r in
           summaries.approx_alarm_code_frequencies_job(spark, data).collect()}
    e = decode_errors(tag_log(spark, data)).filter(F.col("alarm_alarmcode").isNotNull())
    exact = {r[0]: r[1] for r in e.groupBy("alarm_alarmcode").count().collect()}
    n = sum(exact.values())
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sample_readings_by_tag(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    raw = tag_log(spark, data)
    a = tables.sample_readings_by_tag_job(spark, data, seed=3)
    b = tables.sample_readings_by_tag_job(spark, data, seed=3)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(raw).count() == 0
    tag = d.tag_of("pointname")
    n = dict(raw.groupBy(tag.alias("t")).count().collect())
    k = dict(a.groupBy(tag.alias("t")).count().collect())
    for t, total in n.items():
        bound = 4 * math.sqrt(total * 0.01 * 0.99) + 1
        assert abs(k.get(t, 0) - 0.01 * total) <= bound, t
