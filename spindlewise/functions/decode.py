"""Payload decoding as native column expressions.

Each controller tag carries its fields in one text payload.  The decoders
below turn the payload into typed columns with `regexp_extract`, `instr`,
`substring` and `try_cast`, so that decoding runs inside whole-stage codegen
with no Python on the executors.  A field that is absent or unreadable is
NULL; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag names carried after the last '.' of the point name.
STATUS, TOOLS, ERROR, DIAMETER, MACHINE_STATE = "Status", "Tools", "Error", "Diameter", "MachineState"

# Status payload field patterns; the first (leftmost) match wins.
RE_ELAPSED = r"AR([0-9]{2}):([0-9]{2}):([0-9]{2})"
RE_HITS = r"AH\s*([0-9]{1,7})"
RE_PROGRESS = r"AP\s*([0-9]{1,3})"
RE_SPINDLE = r"(ZS[^,]*)"
RE_MODE = r",(MO[^,]*)"
RE_ERRORCODE = r",(EC[^,]*)"
PROGRAM_MARK = ",FN"
# Tools payload: tool number and cumulative hit counter.
RE_TOOL = r"T([0-9]+)"
RE_COUNTER = r"NU([0-9]+)"
# A plain decimal number with optional sign, fraction and exponent.
RE_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
RE_INTEGER = r"^ *[+-]?[0-9]+ *\z"
# Error payloads may start with a controller date stamp 'dd/MM/yy HH:mm:ss '.
RE_ERROR_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} "
RE_ALARM_CODE = r";\s*([0-9]+)\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_of(pointname) -> Column:
    """The tag: text after the last '.' of the point name (NULL stays NULL)."""
    return F.substring_index(_col(pointname), ".", -1)


def machine_code(machine_no) -> Column:
    """Machine number as a zero-padded three-digit code; NULL stays NULL."""
    n = _col(machine_no).cast("int")
    text = n.cast("string")
    # padding is much faster than format_string, which every reading would pay for
    return (F.when(n.between(0, 99), F.lpad(text, 3, "0"))
            .when(n.between(-9, -1), F.concat(F.lit("-0"), F.substring(text, 2, 1))).otherwise(text))


def extract(value, pattern: str, group: int = 1) -> Column:
    """The group of the leftmost match, NULL when the pattern does not match.

    Every pattern here captures at least one character when it matches, so
    an empty result means "no match" and one regex pass suffices.
    """
    return F.nullif(F.regexp_extract(_col(value), pattern, group), F.lit(""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only (tabs are kept)."""
    return F.trim(_col(c))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


# ---- Status ---------------------------------------------------------------

def status_elapsed(value) -> Column:
    """Run time 'ARhh:mm:ss' in seconds; hours may exceed 23."""
    hms = extract(value, RE_ELAPSED, 0)
    h = F.substring(hms, 3, 2).cast("int")
    m = F.substring(hms, 6, 2).cast("int")
    s = F.substring(hms, 9, 2).cast("int")
    return h * 3600 + m * 60 + s


def status_hits(value) -> Column:
    return _try_cast(extract(value, RE_HITS), "int")


def status_progress(value) -> Column:
    return _try_cast(extract(value, RE_PROGRESS), "int")


def status_spindle_field(value) -> Column:
    return extract(value, RE_SPINDLE)


def spindle_mask(field) -> Column:
    """Last six characters of the spindle field."""
    return F.right(_col(field), F.lit(6))


def status_mode(value) -> Column:
    return extract(value, RE_MODE)


def status_error_token(value) -> Column:
    return extract(value, RE_ERRORCODE)


def status_program(value) -> Column:
    """Everything after the first ',FN', commas included, spaces trimmed."""
    v = _col(value)
    pos = F.instr(v, PROGRAM_MARK)
    return F.when(pos > 0, trim_spaces(F.substring(v, pos + 3, F.length(v) + 1)))


# ---- Tools, Diameter, MachineState ------------------------------------------

def tools_number(value) -> Column:
    return _try_cast(extract(value, RE_TOOL), "int")


def tools_counter(value) -> Column:
    return _try_cast(extract(value, RE_COUNTER), "int")


def diameter_mm(value) -> Column:
    """Diameter payload in microns as millimetres; NULL when not a number."""
    v = _col(value)
    return F.when(v.rlike(RE_DECIMAL), _try_cast(trim_spaces(v), "double") / 1000.0)


def machine_state_code(value) -> Column:
    v = _col(value)
    return F.when(v.rlike(RE_INTEGER), _try_cast(trim_spaces(v), "int"))


# ---- Error -----------------------------------------------------------------

def _star(v: Column) -> Column:
    return F.instr(v, "*")


def _last_semicolon(v: Column) -> Column:
    rpos = F.instr(F.reverse(v), ";")
    return F.when(rpos > 0, F.length(v) - rpos + 1).otherwise(F.lit(0))


def error_program(value) -> Column:
    """Program named before the '*' of an Error payload.

    After a controller date stamp the program is read from position 19 for
    (star position - 21) characters, which drops the character before a
    single space; a negative length gives NULL.
    """
    v = _col(value)
    p = _star(v)
    dated_len = p - 21
    dated = F.when(dated_len >= 0, trim_spaces(F.substring(v, F.lit(19), dated_len)))
    plain = trim_spaces(F.substring(v, F.lit(1), p - 1))
    return F.when(p > 0, F.when(v.rlike(RE_ERROR_DATE), dated).otherwise(plain))


def error_message(value) -> Column:
    """Alarm text between the star (prefer ' * ') and the last ';'."""
    v = _col(value)
    p = _star(v)
    spaced = F.instr(v, " * ")
    start = F.when(spaced > 0, spaced + 3).otherwise(p + 1)
    q = _last_semicolon(v)
    return F.when((p > 0) & (q > 0) & (q >= start),
                  trim_spaces(F.substring(v, start, q - start)))


def error_code(value) -> Column:
    return _try_cast(extract(value, RE_ALARM_CODE), "int")


# ---- machine modes -------------------------------------------------------------

# Mode tokens by machine state.
WORKING_MODES = ["MOWORK"]
WAITING_MODES = ["MOWAIT", "MOIDLE"]
STOPPING_MODES = ["MOSTOP", "MOALAM"]
# State codes used by the reports: stopping 1, working 2, waiting 6.
STATE_CODES = {"stopping": 1, "working": 2, "waiting": 6}


def mode_class(mode, mapping: dict | None = None) -> Column:
    """Class of a mode token: 'working', 'waiting', 'stopping', else 'off'.

    `mapping` (class -> list of tokens) replaces the default classes.
    """
    m = _col(mode)
    classes = mapping or {"working": WORKING_MODES, "waiting": WAITING_MODES,
                          "stopping": STOPPING_MODES}
    out = None
    for name, tokens in classes.items():
        out = F.when(m.isin(*tokens), F.lit(name)) if out is None else \
            out.when(m.isin(*tokens), F.lit(name))
    return out.otherwise(F.lit("off"))
