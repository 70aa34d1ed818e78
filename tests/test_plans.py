"""Shape of the physical plans: no Python in the hot path, no all-pairs joins,
no single-partition exchange, and tag filters pushed into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from spindlewise.operators.checks import equal_tables
from spindlewise.plans import cycles, production
from spindlewise.plans.positional import decoder_agreement
from spindlewise.plans.production import production_report_from_staged
from spindlewise.plans.staging import staged_readings
from spindlewise.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunked_plan_keeps_one_exchange_per_window(spark, data_root):
    """With chunking forced, each ordered step still shuffles by (machine, chunk)."""
    data_dir = os.path.join(data_root, "sf0.001")
    staged = staged_readings(read_table(spark, data_dir, "tag_log"), ("Tools",))
    plan = plan_of(cycles.counter_deltas(staged, 3600))
    assert "_sq_chunk" in plan and "SinglePartition" not in plan


def test_chunked_steps_read_stored_rows(spark, data_root):
    """Each chunked step reads its input twice, so decoding must not be part of what it reads."""
    staged = staged_readings(read_table(spark, os.path.join(data_root, "sf0.001"), "tag_log"), ("Tools",))
    assert "StringEndsWith" not in plan_of(cycles.counter_deltas(staged, 3600))


def test_production_report_decodes_each_reading_once(spark, data_root, monkeypatch):
    """Cycles and downtime both read the Status readings, so those are stored once decoded."""
    build, given = production.production_report_from_staged, []
    monkeypatch.setattr(production, "production_report_from_staged",
                        lambda staged, width: given.append(plan_of(staged)) or build(staged, width))
    production.production_report_job(spark, os.path.join(data_root, "sf0.001"))
    assert "StringEndsWith" not in given[0] and "regexp_extract" not in given[0]


def test_tables_are_compared_in_one_pass(spark):
    plan = plan_of(equal_tables(spark.range(5), spark.range(1, 6)))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_only_readings_decoded_differently_are_compared(spark, data_root):
    plan = plan_of(decoder_agreement(read_table(spark, os.path.join(data_root, "sf0.001"), "tag_log")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
