"""Payload decoders on hand-written payloads, including malformed ones."""

from __future__ import annotations

import pytest

from spindlewise.functions.decode import machine_code
from spindlewise.plans.positional import positional_decode
from spindlewise.plans.staging import staged_readings
from tests.rows import frame, reading


def decode(spark, tag, value):
    raw = frame(spark, [reading(84, "2024-01-01 08:00:00", tag, value)])
    return staged_readings(raw).first().asDict(), positional_decode(raw).first().asDict()


STATUS_FULL = "AR00:10:00,AH0001000,AP025,ZS00111101,MOWORK,EC0000,FNA.DRL"


def test_status_well_formed(spark):
    p, q = decode(spark, "Status", STATUS_FULL)
    expected = dict(monitor_elapsed=600, monitor_phdt=1000, monitor_progress=25,
                    spindlefieldraw="ZS00111101", monitor_spindle="111101",
                    machine_mode="MOWORK", statuserrorcode="EC0000", monitor_program="A.DRL")
    for k, v in expected.items():
        assert p[k] == v and q[k] == v, k


def test_status_unpadded_fields(spark):
    p, q = decode(spark, "Status", "AH12,AP7,MOIDLE")
    assert (p["monitor_phdt"], p["monitor_progress"], p["machine_mode"]) == (12, 7, "MOIDLE")
    assert (q["monitor_phdt"], q["monitor_progress"]) == (None, None)


def test_status_mode_needs_comma_and_program_keeps_commas(spark):
    p, q = decode(spark, "Status", "MOWORK,FN A.DRL,X")
    assert p["machine_mode"] is None and p["monitor_program"] == "A.DRL,X"
    assert q["monitor_program"] == " A.DRL,X"


def test_status_stray_run_time_marker(spark):
    p, q = decode(spark, "Status", "ARM,AR00:00:05")
    assert p["monitor_elapsed"] == 5 and q["monitor_elapsed"] is None


def test_status_run_time_past_a_day(spark):
    p, _ = decode(spark, "Status", "AR30:00:01,AP5")
    assert p["monitor_elapsed"] == 108001


@pytest.mark.parametrize("number,code", [(7, "007"), (84, "084"), (999, "999"), (1000, "1000"), (0, "000"),
                                         (-5, "-05"), (-10, "-10"), (None, None)])
def test_machine_code(spark, number, code):
    rows = spark.createDataFrame([(number,)], "machine_no smallint")
    assert rows.select(machine_code("machine_no")).first()[0] == code


def test_tools(spark):
    p, q = decode(spark, "Tools", "T12,NU3400")
    assert (p["monitor_toolno"], p["monitor_nu"]) == (12, 3400) == (q["monitor_toolno"], q["monitor_nu"])


def test_tools_counter_out_of_int_range(spark):
    p, _ = decode(spark, "Tools", "T1,NU99999999999")
    assert p["monitor_toolno"] == 1 and p["monitor_nu"] is None


@pytest.mark.parametrize("value,pattern,positional", [
    ("350", 0.35, 0.35), ("1e3", 1.0, None), ("abc", None, None), ("n/a", None, None),
    (" 2 ", 0.002, None), ("1d", None, None), ("", None, None)])
def test_diameter(spark, value, pattern, positional):
    p, q = decode(spark, "Diameter", value)
    assert p["monitor_diameter"] == pattern and q["monitor_diameter"] == positional


@pytest.mark.parametrize("value,pattern,positional", [
    ("-1", -1, None), (" 2 ", 2, 2), ("2.5", None, None), ("#ERR comm timeout", None, None)])
def test_machine_state(spark, value, pattern, positional):
    p, q = decode(spark, "MachineState", value)
    assert p["machinestate"] == pattern and q["machinestate"] == positional


@pytest.mark.parametrize("value,program,message,code", [
    ("A.DRL * Drill broken;42", "A.DRL", "Drill broken", 42),
    ("01/01/24 08:09:00 A.DRL * Low air; check valve;7", "A.DR", "Low air; check valve", 7),
    ("no star;9", None, None, 9),
    ("a;1 * b", "a;1", None, None),
    ("P * msg;1234567", "P", "msg", 1234567),
    ("P * ;", "P", "", None),
])
def test_errors(spark, value, program, message, code):
    p, q = decode(spark, "Error", value)
    assert (p["monitor_program"], p["alarm_content"], p["alarm_alarmcode"]) == (program, message, code)
    assert q["monitor_program"] is None


def test_unknown_tag_and_missing_point_name(spark):
    raw = frame(spark, [reading(84, "2024-01-01 08:00:00", "Heartbeat", "AP050"),
                        reading(84, "2024-01-01 08:00:01", None, "AP050")])
    rows = staged_readings(raw).collect()
    assert [r["opctag"] for r in rows] == ["Heartbeat", None]
    assert all(r["monitor_progress"] is None for r in rows)
