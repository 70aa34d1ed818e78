"""Publishing a table only if its rows pass their checks, which the write itself counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spindlewise.sources.tables import make_current, new_version, publish_table

REPORT_SCHEMA = "check string, n_rows bigint, failures bigint, should_warn boolean, should_error boolean"


@dataclass(frozen=True)
class RowCheck:
    """A condition in SQL that the rows selected by `where` must meet; NULL counts as met.

    More failures than `warn_above` give a warning, more than `error_above` an error.  None
    turns that off.
    """

    holds: str
    where: str | None = None
    warn_above: int | None = 0
    error_above: int | None = 0


def publish_checked(df: DataFrame, root: str, checks: dict[str, RowCheck],
                    partition_by: list[str] | None = None) -> tuple[str | None, DataFrame]:
    """Write `df` as a new version of the table at `root`; it becomes current if no check gives an error.

    All checks are counted while the rows are written, without another pass over them.  Returns
    the version's folder, or None if readers keep the earlier version, and one report row per
    check: the rows it looked at, its failures and both flags.  The rows of a refused version stay
    below `root`/versions, to be looked into.
    """
    counts, names = Observation("checks"), list(checks)
    metrics = []
    for i, check in enumerate(checks.values()):
        chosen = F.lit(True) if check.where is None else F.coalesce(F.expr(check.where), F.lit(False))
        metrics += [F.count_if(chosen).alias(f"rows_{i}"), F.count_if(chosen & ~F.expr(check.holds)).alias(f"failures_{i}")]
    version = new_version()
    folder = f"{root}/versions/{version}"
    publish_table(df.observe(counts, *metrics) if metrics else df, folder, partition_by)
    found = counts.get if metrics else {}

    def over(limit: int | None, failures: int) -> bool:
        return limit is not None and failures > limit

    report = [(name, found[f"rows_{i}"], found[f"failures_{i}"], over(checks[name].warn_above, found[f"failures_{i}"]),
               over(checks[name].error_above, found[f"failures_{i}"])) for i, name in enumerate(names)]
    refused = any(row[-1] for row in report)
    return None if refused else make_current(df.sparkSession, root, version), df.sparkSession.createDataFrame(report, REPORT_SCHEMA)
