"""Surrogate keys and NULL-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    A NULL part counts as a text of its own, or with `nulls_as_empty` as an empty one.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit("" if nulls_as_empty else NULL_KEY_PART)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(*columns) -> Column:
    """Sum treating NULL as 0."""
    out = F.lit(0)
    for c in columns:
        out = out + F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
    return out


def safe_subtract(first, *columns) -> Column:
    """The first value less all others, treating NULL as 0."""
    return safe_add(first) - safe_add(*columns)


def safe_divide(numerator, denominator) -> Column:
    """Fractional division; NULL when the divisor is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def width_bucket(value, low: float, high: float, buckets: int) -> Column:
    """Equal-width bin of `value` in [low, high): 0 below, buckets + 1 at or above.

    A value on an edge goes to the upper bin.
    """
    v = F.col(value) if isinstance(value, str) else value
    width = (high - low) / buckets
    return (F.when(v < low, F.lit(0)).when(v >= high, F.lit(buckets + 1))
            .otherwise(F.floor((v - low) / width) + 1).cast("int"))
