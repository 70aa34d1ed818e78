"""Discovering the tables of a data set folder by name pattern."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from spindlewise.operators.reshape import union_tables
from spindlewise.sources.tables import publish_version


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the Parquet tables (`<name>.parquet`) in a folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def tables_like(spark: SparkSession, data_dir: str, pattern: str,
                exclude: str | None = None) -> list[str]:
    rx = re.compile(like_to_regex(pattern), re.IGNORECASE)
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    return [n for n in list_tables(spark, data_dir)
            if rx.match(n) and not (ex and ex.match(n))]


def scan_by_pattern(spark: SparkSession, data_dir: str, pattern: str,
                    exclude: str | None = None) -> DataFrame:
    """Every table whose name matches, in name order, as one table by column name."""
    names = tables_like(spark, data_dir, pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    return union_tables({n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet")
                         for n in names})


def scan_databases(spark: SparkSession, database_pattern: str, table_pattern: str,
                   exclude: str | None = None) -> DataFrame:
    """Every catalog table whose database and name match, as one table by column name.

    Patterns are those of SQL LIKE and ignore case.  `source_relation` names each row's table.
    """
    def matches(name: str, pattern: str) -> bool:
        return re.match(like_to_regex(pattern), name, re.IGNORECASE | re.DOTALL) is not None

    names = [f"{database.name}.{table.name}" for database in spark.catalog.listDatabases()
             if matches(database.name, database_pattern)
             for table in spark.catalog.listTables(database.name)
             if not table.isTemporary and matches(table.name, table_pattern)
             and not (exclude and matches(table.name, exclude))]
    if not names:
        raise ValueError(f"no table matches {database_pattern!r} and {table_pattern!r}")
    return union_tables({name.lower(): spark.table(name) for name in sorted(names)})


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let the catalog table `name` (`database.table`) hold the Parquet files at `path`.

    A table that exists changes its place in one step, so readers see either the old rows or
    the new ones; the old files stay, and so do DataFrames that read them.  The columns of an
    existing table are fixed: files with others raise an error and leave it as it is.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes != spark.read.parquet(path).dtypes:
            raise ValueError(f"the files at {path} do not have the columns of table {name}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def store_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write `df` as a new version below `root`, then make it the catalog table `name`."""
    return point_table(df.sparkSession, name, publish_version(df, root, name=name))


def union_matching_tables_job(spark: SparkSession, data_dir: str, pattern: str = "tag%"):
    return scan_by_pattern(spark, data_dir, pattern)


# ---- DuckDB SQL stating the same result for the default pattern 'tag%' ------------------

UNION_MATCHING_TABLES_SQL = """
SELECT 'tag_export' AS source_relation, monitor_machineno, timestamp_utc, timestamp_sgt, quality,
       value, pointname, source_file, CAST(NULL AS SMALLINT) AS machine_no,
       CAST(NULL AS INTEGER) AS status, CAST(NULL AS TIMESTAMPTZ) AS ingested_at
FROM tag_export
UNION ALL
SELECT 'tag_log', NULL, CAST(timestamp_utc AS VARCHAR), CAST(timestamp_sgt AS VARCHAR), NULL,
       value, pointname, NULL, machine_no, status, ingested_at
FROM tag_log
"""
