"""Ranks over a whole table that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.session import shared_dir

# monotonically_increasing_id() keeps the row's place within its partition in these bits
PLACE_BITS = 33


def global_rank(df: DataFrame, order: list[str | Column], rank_name: str = "rank_no") -> DataFrame:
    """Number all rows 1, 2, 3 ... in `order`, as a long column `rank_name`.

    The rows are sorted by ranges, each in a task of its own, and a row's number is its place
    in its range after the rows of the ranges before it.  Rows that tie get numbers in any
    order, so `order` should end in a unique column.  Spark samples the input to find the
    ranges: store it first where it is dear to compute.
    """
    shared_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", PLACE_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition, whatever the size of the table
    before = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(before), part == F.col("_part")) \
        .withColumn(rank_name, F.col("_before") + place + 1).drop("_place", "_part", "_before")
