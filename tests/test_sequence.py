"""Chunked ordered steps must equal plain per-key windows, whatever the chunking."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spindlewise.operators.asof import asof_label
from spindlewise.operators.sequence import Sequence, plan_chunk_seconds


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 2, 1)
    rows = []
    for i in range(3000):
        # one key holds about a third of the rows; NULL is a key too
        key = rnd.choice(["hot"] * 10 + ["a", "b", "c", None] * 5)
        t = base + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400))
        rows.append((key, t, i, rnd.choice([0, 0, 1, 5, None])))
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, seq long, v int")


def plain(df):
    w = Window.partitionBy("k").orderBy("t", "seq")
    return df.select(
        "seq", F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("best_before"))


@pytest.mark.parametrize("width", [0, 1, 600, 3600, 86400])
def test_chunked_equals_plain(spark, events, width):
    seq = Sequence(keys=["k"], order=["t", "seq"], time_col="t", chunk_seconds=width)
    out = seq.neighbours(events, prev={"prev_v": "v"}, next={"next_t": "t"})
    out = seq.running(out, "run", "v", "sum")
    out = seq.running(out, "best_before", "v", "max", inclusive=False)
    got = sorted(tuple(r) for r in seq.finish(out).select(
        "seq", "prev_v", "next_t", "run", "best_before").collect())
    want = sorted(tuple(r) for r in plain(events).collect())
    assert got == want


def test_asof_equals_inequality_join(spark, events):
    points = events.filter(F.col("seq") % 3 == 0).select("k", "t", "seq")
    cands = events.filter(F.col("seq") % 3 != 0).select("k", "t", F.col("seq").alias("cseq"))
    got = asof_label(points, cands, ["k"], "t", F.struct("t", "cseq"), "m", 3600)
    got = sorted((r.seq, None if r.m is None else r.m.cseq) for r in got.collect())
    j = points.alias("p").join(cands.alias("c"), F.col("p.k").eqNullSafe(F.col("c.k")) &
                               (F.col("c.t") <= F.col("p.t")), "left")
    best = j.groupBy("p.seq").agg(F.max(F.struct("c.t", "c.cseq")).alias("m"))
    want = sorted((r.seq, None if r.m is None or r.m.cseq is None else r.m.cseq)
                  for r in best.collect())
    assert got == want


def test_plan_chunk_seconds(spark, events):
    assert plan_chunk_seconds(events, ["k"], "t", rows_per_chunk=10**9) == 0
    width = plan_chunk_seconds(events, ["k"], "t", rows_per_chunk=100)
    assert 1 <= width < 5 * 86400


def test_a_stray_clock_and_a_burst_leave_chunks_near_their_target(spark):
    """Made-up readings: one machine fills a day, with a burst in one hour; another has a 1970 reading."""
    start = F.lit("2025-02-01 00:00:00").cast("timestamp_ntz")
    day = spark.range(86_400).select(F.lit("busy").alias("k"), F.timestamp_add("SECOND", F.col("id"), start).alias("t"))
    burst = spark.range(20_000).select(
        F.lit("busy").alias("k"), F.timestamp_add("SECOND", F.col("id") % 3600, start).alias("t"))
    stray = spark.range(1).select(F.lit("stray").alias("k"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("t"))
    rows = day.unionByName(burst).unionByName(stray)
    width = plan_chunk_seconds(rows, ["k"], "t", rows_per_chunk=1000)
    seq = Sequence(keys=["k"], order=["t"], time_col="t", chunk_seconds=width)
    largest = seq.prepare(rows).groupBy("k", "_sq_chunk").count().agg(F.max("count")).first()[0]
    assert 500 <= largest <= 1100
