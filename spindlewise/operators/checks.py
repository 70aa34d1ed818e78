"""Data-quality checks as DataFrames of violations.

Every check returns the violating rows (or groups) as a lazy DataFrame, so
checks compose with the jobs they guard and run distributed.  SQL
three-valued logic applies: a NULL predicate is not a violation.
`quality_report` reduces named checks to one row each with failure counts
and warn/error flags.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewise.operators.sequence import Sequence, plan_chunk_seconds


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once: unique_field, n_records."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, accepted: DataFrame | Iterable,
                    accepted_column: str | None = None) -> DataFrame:
    """Non-null values outside the accepted set: value_field, n_records.

    The accepted set is a list or a one-column DataFrame (anti join).
    """
    values = df.filter(F.col(column).isNotNull())
    if isinstance(accepted, DataFrame):
        acc = accepted.select(F.col(accepted_column or accepted.columns[0]).alias("_acc"))
        values = values.join(acc, F.col(column) == F.col("_acc"), "left_anti")
    else:
        values = values.filter(~F.col(column).isin(list(accepted)))
    return values.groupBy(F.col(column).alias("value_field")).agg(
        F.count(F.lit(1)).alias("n_records"))


def accepted_range(df: DataFrame, column: str, low=None, high=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside either optional bound."""
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c < low) if inclusive else (c <= low))
    if high is not None:
        bad = bad | ((c > high) if inclusive else (c >= high))
    return df.filter(bad)


def rejected_values(df: DataFrame, column: str, denied: Iterable) -> DataFrame:
    """Distinct non-null values found in a deny list."""
    return df.select(column).filter(F.col(column).isin(list(denied))).distinct()


def expression_true(df: DataFrame, expression) -> DataFrame:
    """Rows where the boolean expression is false."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~e)


def not_empty_string(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Non-null values that are empty (after removing surrounding spaces by default)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ((F.trim(c) if trim else c) == ""))


def at_least_one(df: DataFrame, column: str, group_by: list[str]) -> DataFrame:
    """Groups with no non-null value of `column`."""
    return (df.groupBy(*group_by).agg(F.count(column).alias("_n"))
            .filter(F.col("_n") == 0).drop("_n"))


def not_constant(df: DataFrame, column: str, group_by: list[str]) -> DataFrame:
    """Groups with exactly one distinct non-null value (all-NULL passes)."""
    return (df.groupBy(*group_by).agg(F.count_distinct(column).alias("_n"))
            .filter(F.col("_n") == 1).drop("_n"))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: list[str] | None = None) -> DataFrame:
    """Groups whose non-null share of `column` lies outside [at_least, at_most]."""
    share = (F.count(column) / F.count(F.lit(1))).cast("double")
    g = df.groupBy(*(group_by or [])).agg(share.alias("not_null_share"))
    return g.filter((F.col("not_null_share") < at_least) | (F.col("not_null_share") > at_most))


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Composite keys occurring more than once (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def relationship(child: DataFrame, column: str, parent: DataFrame, field: str,
                 child_where=None, parent_where=None) -> DataFrame:
    """Child rows whose non-null key has no parent row (one row per child row)."""
    c = child.filter(F.col(column).isNotNull())
    if child_where is not None:
        c = c.filter(child_where)
    p = parent if parent_where is None else parent.filter(parent_where)
    p = p.select(F.col(field).alias("_parent_key")).distinct()
    return c.join(p, F.col(column) == F.col("_parent_key"), "left_anti")


def _ordered(df: DataFrame, group_by: list[str] | None, order: list[str], time_col: str):
    """A chunked sequence over `df` (see operators.sequence); ungrouped input gets a
    constant key and is split by value ranges instead of running in one task."""
    keys = list(group_by or [])
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    width = plan_chunk_seconds(df, keys, time_col)
    return df, Sequence(keys=keys, order=order, time_col=time_col, chunk_seconds=width)


def sequential(df: DataFrame, column: str, step: int = 1,
               group_by: list[str] | None = None, part: str | None = None) -> DataFrame:
    """Rows whose value is not the previous value (in sorted order) plus a step.

    The step is `step` units of `part` ('hour', 'day', ...) for date and
    timestamp columns, else the number `step`.  Adds `previous_<column>`;
    the first row of each group passes.
    """
    prev_name = f"previous_{column}"
    base = df.filter(F.col(column).isNotNull())
    base, seq = _ordered(base, group_by, [column], column)
    out = seq.finish(seq.neighbours(base, prev={prev_name: column})).drop("_all")
    if part:
        expected = F.timestamp_add(part.upper(), F.lit(step), F.col(prev_name))
        if df.schema[column].dataType.typeName() == "date":
            expected = expected.cast("date")
    else:
        expected = F.col(prev_name) + step
    return out.filter(F.col(prev_name).isNotNull() & (F.col(column) != expected))


def exclusive_ranges(df: DataFrame, low: str, high: str, partition_by: list[str],
                     gaps: str = "allowed", zero_length: bool = False) -> DataFrame:
    """Ranges that are empty, open or fail to meet the next range as required.

    `gaps`: 'allowed' (high <= next low), 'not_allowed' (high == next low) or
    'required' (high < next low).  Adds `next_<low>`.
    """
    nxt = f"next_{low}"
    # of ranges with the same start, an open one is last
    base, seq = _ordered(df.withColumn("_open", F.col(high).isNull()), partition_by, [low, "_open", high], low)
    out = seq.finish(seq.neighbours(base, next={nxt: low, "_has_next": F.lit(True)})).drop("_all")
    lo, hi, n = F.col(low), F.col(high), F.col(nxt)
    shape = (lo <= hi) if zero_length else (lo < hi)
    meet = {"allowed": hi <= n, "not_allowed": hi == n, "required": hi < n}[gaps]
    ok = lo.isNotNull() & hi.isNotNull() & shape & (F.col("_has_next").isNull() | meet)
    return out.filter(~F.coalesce(ok, F.lit(False))).drop("_has_next", "_open")


def time_before(as_of: str, part: str, interval: int) -> Column:
    """The instant `interval` calendar parts ('hour', 'day', 'month', ...) before `as_of`."""
    return F.timestamp_add(part.upper(), F.lit(-interval), F.lit(as_of).cast("timestamp_ntz"))


def recency(df: DataFrame, column: str, threshold: Column,
            group_by: list[str] | None = None, date_only: bool = False) -> DataFrame:
    """Groups whose newest value is older than `threshold` (an empty table passes).

    With `date_only` both are compared by their dates.
    """
    newest = F.max(column)
    if date_only:
        newest, threshold = newest.cast("date"), threshold.cast("date")
    g = df.groupBy(*(group_by or [])).agg(newest.alias("most_recent"))
    return g.filter(F.col("most_recent") < threshold)


def _count_by(df: DataFrame, group_by: list[str], name: str) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def _join_groups(a: DataFrame, b: DataFrame, group_by: list[str],
                 missing_as_zero: bool = False) -> DataFrame:
    b2 = b.select(*[F.col(k).alias(f"_b_{k}") for k in group_by], "count_b")
    cond = F.lit(True)
    for k in group_by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    if not missing_as_zero:
        return a.join(b2, cond, "inner").drop(*[f"_b_{k}" for k in group_by])
    j = a.join(b2, cond, "full")
    keys = [F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) if k in a.columns else F.col(k)
            for k in group_by]
    return j.select(*keys, F.coalesce("count_a", F.lit(0)).alias("count_a"),
                    F.coalesce("count_b", F.lit(0)).alias("count_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: list[str],
                   missing_as_zero: bool = False) -> DataFrame:
    """Groups present on both sides with count_a, count_b and diff = |a - b|.

    A group missing from one side adds no failures unless `missing_as_zero`;
    the check fails when the sum of diff is not 0.
    """
    j = _join_groups(_count_by(a, group_by, "count_a"), _count_by(b, group_by, "count_b"),
                     group_by, missing_as_zero)
    return j.withColumn("diff", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows(a: DataFrame, b: DataFrame, group_by: list[str],
               missing_as_zero: bool = False) -> DataFrame:
    """Groups on both sides with row_count_delta: a - b if a > b, 1 if equal, else 0."""
    j = _join_groups(_count_by(a, group_by, "count_a"), _count_by(b, group_by, "count_b"),
                     group_by, missing_as_zero)
    ca, cb = F.col("count_a"), F.col("count_b")
    return j.withColumn("row_count_delta",
                        F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
                        .cast("long"))


def same_frequencies(a: DataFrame, column_a: str, b: DataFrame, column_b: str,
                     value_name: str = "value") -> DataFrame:
    """(value, count) pairs on one side only, tagged which_side 'a' or 'b'."""
    fa = a.groupBy(F.col(column_a).alias(value_name)).agg(F.count(F.lit(1)).alias("n_records"))
    fb = b.groupBy(F.col(column_b).alias(value_name)).agg(F.count(F.lit(1)).alias("n_records"))
    return (fa.subtract(fb).withColumn("which_side", F.lit("a"))
            .unionByName(fb.subtract(fa).withColumn("which_side", F.lit("b")))
            .select("which_side", value_name, "n_records"))


def equal_tables(a: DataFrame, b: DataFrame, columns: list[str] | None = None,
                 exclude: list[str] | None = None, precision: int = 0) -> DataFrame:
    """Symmetric set difference tagged which_diff ('a_minus_b' / 'b_minus_a').

    Duplicates are ignored.  With `precision` > 0 floating and decimal
    columns are rounded first.  Differing column sets are an error unless
    `columns` is given.
    """
    ex = {c.lower() for c in (exclude or [])}
    if columns is None:
        if sorted(c.lower() for c in a.columns) != sorted(c.lower() for c in b.columns):
            raise ValueError("tables have different columns; pass `columns`")
        columns = [c for c in a.columns if c.lower() not in ex]
    else:
        columns = [c for c in columns if c.lower() not in ex]

    def prep(df):
        cols = []
        for c in columns:
            t = df.schema[c].dataType.typeName()
            if precision and t in ("double", "float", "decimal"):
                cols.append(F.round(F.col(c), precision).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    side = F.col("_side")
    both = prep(a).withColumn("_side", F.lit(0)).unionByName(prep(b).withColumn("_side", F.lit(1)))
    return (both.groupBy(*columns).agg(F.min(side).alias("_side"), F.max(side).alias("_last"))
            .filter(side == F.col("_last"))
            .select(*columns, F.when(side == 0, "a_minus_b").otherwise("b_minus_a").alias("which_diff")))


def compare_tables(a: DataFrame, b: DataFrame, buckets: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Whether two tables with the same columns hold the same distinct rows.

    Rows are dealt into buckets by their hash, and one aggregation sums each side's hashes per
    bucket, which does not depend on their order.  Only buckets whose sums differ are
    compared row by row, so equal tables cost no more than that.

    Returns one row (rows_a, rows_b, only_a, only_b and failures: both sides' extra rows and the
    difference of their numbers) and the extra rows, tagged as by `equal_tables`.
    """
    row_hash = F.xxhash64(*a.columns)
    sides = [df.select(*a.columns).withColumns({"_hash": row_hash, "_bucket": F.pmod(row_hash, F.lit(buckets))})
             for df in (a, b)]
    sums = sides[0].select("_hash", "_bucket", F.lit(1).alias("_a")).union(sides[1].select("_hash", "_bucket", F.lit(0))) \
        .groupBy("_bucket").agg(F.sum("_a").alias("a"), F.sum(1 - F.col("_a")).alias("b"),
                                F.sum(F.col("_hash").cast("decimal(38,0)") * (2 * F.col("_a") - 1)).alias("rest")).collect()
    differ = [row["_bucket"] for row in sums if row.rest or row.a != row.b]
    extra = equal_tables(*[side.filter(F.col("_bucket").isin(differ)).select(*a.columns) for side in sides])
    only = [F.count_if(F.col("which_diff") == name) for name in ("a_minus_b", "b_minus_a")]
    counts = extra.agg(F.lit(sum(row.a for row in sums)).cast("long").alias("rows_a"),
                       F.lit(sum(row.b for row in sums)).cast("long").alias("rows_b"),
                       only[0].alias("only_a"), only[1].alias("only_b"), (only[0] + only[1] + F.abs(only[0] - only[1])).alias("failures"))
    return counts, extra


def quality_report(checks: dict[str, DataFrame], warn_if: str = "!= 0",
                   error_if: str = "!= 0", name_columns: list[str] | None = None,
                   spark=None) -> DataFrame:
    """One row per check: failures, should_warn, should_error.

    A check is a DataFrame of violations, and its failures are their number.
    """
    rows = []
    for name, v in checks.items():
        if not isinstance(v, DataFrame):
            raise TypeError(f"check {name} is not a DataFrame of violations")
        rows.append(v.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                    .withColumn("check", F.lit(name)))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return with_flags(out, warn_if, error_if)


def with_flags(df: DataFrame, warn_if: str = "!= 0", error_if: str = "!= 0") -> DataFrame:
    return df.withColumns({
        "should_warn": F.expr(f"failures {warn_if}"),
        "should_error": F.expr(f"failures {error_if}"),
    })
