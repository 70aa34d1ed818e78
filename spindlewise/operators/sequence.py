"""Ordered per-key steps (previous/next row, running aggregates) that stay
balanced when one key holds a large share of all rows.

A plain `Window.partitionBy(key)` sends each key's whole history to one task,
so a machine that logs a third of all readings would become one giant task.
Here each key's rows are cut into time chunks.  Windows run within
(key, chunk); a per-chunk summary (one row per chunk, aggregated map-side)
carries the last value, first value or running total across chunk
boundaries, and is joined back on (key, chunk).  The result equals the plain
window; the largest task holds about `rows_per_chunk` rows.  The rows are stored
before such a step, because it reads them twice and steps follow one another.

The chunk width is a duration.  `plan_chunk_seconds` derives it from the most
rows that any key has within one hour, so neither a stray clock nor a burst
leaves a key unsplit, unless `spindlewise.sequence.chunkSeconds` fixes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindlewise.sources.tables import stored

CHUNK_SECONDS_CONF = "spindlewise.sequence.chunkSeconds"
ROWS_PER_CHUNK_CONF = "spindlewise.sequence.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 500_000
# Time step in which rows are counted to find where a key is busiest.
STEP_SECONDS = 3600
# Chunk width meaning "one chunk per key" (every key is small enough).
SINGLE_CHUNK = 0

_EPOCH = "1970-01-01 00:00:00"
_NULL_CHUNK = -(2 ** 62)


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970 for a timestamp or timestamp_ntz column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                            col.cast("timestamp_ntz"))


def plan_chunk_seconds(df: DataFrame, keys: list[str], time_col: str,
                       rows_per_chunk: int | None = None) -> int:
    """Chunk width that holds about `rows_per_chunk` rows where a key is busiest.

    Counts rows by key and hour (of a numeric column: by 3,600 values) and brings back
    a single row of maxima.  Returns 0 when even the key with the most rows fits in one
    chunk: each key is then one window partition and no carry is needed.
    """
    spark = df.sparkSession
    fixed = spark.conf.get(CHUNK_SECONDS_CONF, None)
    if fixed:
        return max(1, int(fixed))
    target = int(rows_per_chunk or spark.conf.get(ROWS_PER_CHUNK_CONF, None)
                 or DEFAULT_ROWS_PER_CHUNK)
    if isinstance(df.schema[time_col].dataType, T.NumericType):
        t = F.col(time_col).cast("long")
    else:
        t = epoch_seconds(time_col)
    steps = df.groupBy(*keys, F.floor(t / STEP_SECONDS).alias("_step")).agg(F.count(F.lit(1)).alias("n"))
    row = (steps.groupBy(*keys)
           .agg(F.sum("n").alias("n"), F.max(F.when(F.col("_step").isNotNull(), F.col("n"))).alias("busiest"))
           .agg(F.max("n").alias("n"), F.max("busiest").alias("busiest")).first())
    if not row["busiest"] or row["n"] <= target:
        return SINGLE_CHUNK
    return max(1, STEP_SECONDS * target // row["busiest"])


@dataclass
class Sequence:
    """Ordered steps over `order` within each value of `keys`.

    `time_col` must be the first ordering column (or increase with it); the
    chunk of a row is its time (in seconds, or the value of a numeric
    column) divided by `chunk_seconds`.
    """

    keys: list[str]
    order: list[str]
    time_col: str
    chunk_seconds: int
    _pk: list[str] = field(default_factory=list, init=False)

    @property
    def single(self) -> bool:
        """One chunk per key: plain per-key windows, no carry across chunks."""
        return not self.chunk_seconds

    def __post_init__(self):
        self._pk = [f"_sq_k{i}" for i in range(len(self.keys))] + \
                   [f"_sq_n{i}" for i in range(len(self.keys))]

    # -- preparation ---------------------------------------------------------
    def prepare(self, df: DataFrame) -> DataFrame:
        """Add non-null key columns and the chunk number (idempotent)."""
        if "_sq_chunk" in df.columns:
            return df
        cols = {}
        for i, k in enumerate(self.keys):
            dt = df.schema[k].dataType
            fill = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
            cols[f"_sq_k{i}"] = F.coalesce(F.col(k), fill)
            cols[f"_sq_n{i}"] = F.col(k).isNull()
        if self.single:
            cols["_sq_chunk"] = F.lit(0).cast("long")
            return df.withColumns(cols)
        if isinstance(df.schema[self.time_col].dataType, T.NumericType):
            position = F.col(self.time_col)
        else:
            position = epoch_seconds(self.time_col)
        chunk = F.floor(position / F.lit(self.chunk_seconds))
        cols["_sq_chunk"] = F.coalesce(chunk, F.lit(_NULL_CHUNK)).cast("long")
        return df.withColumns(cols)

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the helper columns."""
        return df.drop(*[c for c in df.columns if c.startswith("_sq_")])

    def _window(self):
        return Window.partitionBy(*self._pk, "_sq_chunk").orderBy(*self.order)

    def _chunk_window(self):
        return Window.partitionBy(*self._pk).orderBy("_sq_chunk")

    def _order_struct(self) -> Column:
        return F.struct(*[F.col(c) for c in self.order])

    # -- previous and next row ------------------------------------------------
    def neighbours(self, df: DataFrame, prev: dict | None = None,
                   next: dict | None = None) -> DataFrame:
        """Add columns holding values of the previous and/or next row.

        `prev` and `next` map an output column name to the input column whose
        value is taken from the neighbouring row (NULL at the ends).
        """
        base = self.prepare(df)
        w = self._window()
        if self.single:
            new = {}
            if prev:
                new["_sq_prev_in"] = F.lag(_pack(prev)).over(w)
            if next:
                new["_sq_next_in"] = F.lead(_pack(next)).over(w)
            out = base.withColumns(new)
            fields = {}
            if prev:
                fields.update({n: F.col("_sq_prev_in").getField(n) for n in prev})
            if next:
                fields.update({n: F.col("_sq_next_in").getField(n) for n in next})
            return out.withColumns(fields).drop("_sq_prev_in", "_sq_next_in")
        out = base = stored(base, "sequence")
        aggs = []
        if prev:
            out = out.withColumn("_sq_prev_in", F.lag(_pack(prev)).over(w))
            aggs.append(F.max_by(_pack(prev), self._order_struct()).alias("_sq_last"))
        if next:
            out = out.withColumn("_sq_next_in", F.lead(_pack(next)).over(w))
            aggs.append(F.min_by(_pack(next), self._order_struct()).alias("_sq_first"))
        summary = base.groupBy(*self._pk, "_sq_chunk").agg(*aggs)
        cw = self._chunk_window()
        carry = []
        if prev:
            carry.append(F.lag("_sq_last").over(cw).alias("_sq_prev_carry"))
        if next:
            carry.append(F.lead("_sq_first").over(cw).alias("_sq_next_carry"))
        summary = summary.select(*self._pk, "_sq_chunk", *carry)
        out = out.join(summary, on=[*self._pk, "_sq_chunk"], how="left")
        new = {}
        if prev:
            p = F.coalesce(F.col("_sq_prev_in"), F.col("_sq_prev_carry"))
            new.update({name: p.getField(name) for name in prev})
        if next:
            n = F.coalesce(F.col("_sq_next_in"), F.col("_sq_next_carry"))
            new.update({name: n.getField(name) for name in next})
        return out.withColumns(new).drop("_sq_prev_in", "_sq_prev_carry",
                                         "_sq_next_in", "_sq_next_carry")

    # -- running aggregates ---------------------------------------------------
    def running(self, df: DataFrame, out_col: str, value, func: str = "sum",
                inclusive: bool = True) -> DataFrame:
        """Running sum, max or min of `value` over earlier rows of the key.

        With `inclusive` the current row is included.  Works for any ordered
        type with max/min (structs included), so "latest qualifying row at or
        before" is a running max of a struct led by the ordering fields.
        """
        agg = {"sum": F.sum, "max": F.max, "min": F.min}[func]
        base = self.prepare(df).withColumn("_sq_val", _as_col(value))
        frame = self._window().rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        if self.single:
            return base.withColumn(out_col, agg("_sq_val").over(frame)).drop("_sq_val")
        base = stored(base, "sequence")
        out = base.withColumn("_sq_run_in", agg("_sq_val").over(frame))
        summary = base.groupBy(*self._pk, "_sq_chunk").agg(agg("_sq_val").alias("_sq_tot"))
        before = self._chunk_window().rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.select(*self._pk, "_sq_chunk",
                                 agg("_sq_tot").over(before).alias("_sq_carry"))
        out = out.join(summary, on=[*self._pk, "_sq_chunk"], how="left")
        run_in, carry = F.col("_sq_run_in"), F.col("_sq_carry")
        if func == "sum":
            combined = F.when(run_in.isNull() & carry.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(run_in, F.lit(0)))
        elif func == "max":
            combined = F.greatest(carry, run_in)
        else:
            combined = F.least(carry, run_in)
        return out.withColumn(out_col, combined).drop("_sq_val", "_sq_run_in", "_sq_carry")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pack(cols: dict) -> Column:
    return F.struct(*[_as_col(src).alias(name) for name, src in cols.items()])
