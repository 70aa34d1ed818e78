"""Joins of intervals that overlap each other, without comparing all pairs of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plan_bin_micros(intervals: DataFrame, start: str, end: str) -> int:
    """A bin width at which the intervals fall into about three pieces each, whatever their lengths."""
    length = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    row = intervals.agg(F.count(F.lit(1)).alias("n"), F.sum(length.cast("double")).alias("micros")).first()
    return max(1_000_000, int((row.micros or 0) / (2 * max(row.n, 1))))


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str], start: str, end: str,
                 bin_micros: int, other: str = "other_") -> DataFrame:
    """All pairs of a left and a right interval with equal keys that share more than an instant.

    Both sides are cut at multiples of `bin_micros` and meet in the bins that they share; a pair
    counts in the first of these only.  Columns of the right side but for the keys are renamed
    with the prefix `other`.  Adds overlap_start and overlap_end.  Intervals that are empty or
    lack a bound, and rows without a key, have no partner.
    """
    def bin_of(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / bin_micros)

    def pieces(df: DataFrame) -> DataFrame:
        return df.filter(F.col(start) < F.col(end)).withColumn("_first", bin_of(start)) \
            .withColumn("_bin", F.explode(F.sequence("_first", bin_of(end))))

    second = pieces(right)
    second = second.select(*keys, "_bin", *[F.col(c).alias(f"{other}{c}") for c in second.columns if c not in [*keys, "_bin"]])
    pairs = pieces(left).join(second, [*keys, "_bin"]).filter(F.greatest("_first", f"{other}_first") == F.col("_bin"))
    shared = pairs.withColumns({"overlap_start": F.greatest(start, f"{other}{start}"),
                                "overlap_end": F.least(end, f"{other}{end}")})
    return shared.filter("overlap_start < overlap_end").drop("_bin", "_first", f"{other}_first")
