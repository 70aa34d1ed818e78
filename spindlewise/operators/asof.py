"""As-of labelling: attach to each event the latest qualifying row of another
table at or before it, per key, without a range join.

Both tables are unioned into one ordered stream; a running max of a struct
led by the ordering fields (operators.sequence, chunked) carries the latest
candidate forward.  Candidates sort before events at equal times, so the
match is inclusive.  This replaces the all-pairs comparison a range or
correlated top-1 join would plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewise.operators.sequence import Sequence


def asof_label(events: DataFrame, candidates: DataFrame, keys: list[str], time_col: str,
               candidate_value: Column, out_col: str, chunk_seconds: int) -> DataFrame:
    """Add `out_col`: the max of `candidate_value` over candidates of the same
    key with time <= the event's time (NULL if none).

    `candidates` must hold `keys` and `time_col`; `candidate_value` is an
    expression over it, usually a struct whose leading fields rank the
    candidates (latest first under max).
    """
    ev_cols = events.columns
    cand = candidates.select(*keys, time_col, candidate_value.alias("_asof_v"),
                             F.lit(0).alias("_asof_kind"))
    ev = events.withColumns({"_asof_v": F.lit(None).cast(cand.schema["_asof_v"].dataType),
                             "_asof_kind": F.lit(1)})
    stream = ev.unionByName(cand, allowMissingColumns=True)
    seq = Sequence(keys=keys, order=[time_col, "_asof_kind"], time_col=time_col,
                   chunk_seconds=chunk_seconds)
    labelled = seq.running(stream, out_col, "_asof_v", "max", inclusive=True)
    return seq.finish(labelled.filter(F.col("_asof_kind") == 1)).select(*ev_cols, out_col)


def latest_before_anchor(events: DataFrame, anchors: DataFrame, keys: list[str], time_col: str,
                         anchor_time: str, ranked: Column, out_col: str) -> DataFrame:
    """Per key, the greatest `ranked` value among events no later than the key's anchor.

    `anchors` has one row per key (for example each machine's latest
    reading).  Events are joined to their key's anchor, filtered on time and
    reduced with a max, which Spark combines map-side.
    Adds `anchor_time` to the output next to `out_col`.
    """
    a = anchors.select(*[F.col(k).alias(f"_a_{k}") for k in keys], anchor_time)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_a_{k}"))
    joined = events.join(a, cond, "inner").filter(F.col(time_col) <= F.col(anchor_time))
    return joined.groupBy(*keys).agg(F.max(F.struct(ranked.alias("v"), F.col(anchor_time)))
                                     .alias("_best")).select(
        *keys, F.col("_best.v").alias(out_col), F.col(f"_best.{anchor_time}").alias(anchor_time))
