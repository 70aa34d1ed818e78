"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.session import shared_dir


def _lower(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Hang the neighbours of each node on its lowest one."""
    lowest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return edges.join(lowest, "a").select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a and b) with the lowest node it can reach.

    Each round hangs a node's higher neighbours, then its lower ones, on the lowest of
    its neighbours, until only stars are left.  The number of rounds grows with the
    logarithm of the longest path.  Edges with a NULL end are ignored, repeated edges and
    loops change nothing.  Returns node and component for every node with an edge to
    another one.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = ends.union(ends.select("b", "a"))
        high = _lower(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        high = high.where("a <> b").distinct()
        low = _lower(high, high)
        ends = low.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(low.select("a", "low")).where("a <> b").distinct().checkpoint()
        seen = ends.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return ends.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(ends.select("b", "b").distinct())
