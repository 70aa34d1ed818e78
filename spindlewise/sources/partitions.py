"""Catalog tables whose partitions are replaced one at a time, each in a single step.

New rows go to a new folder, and then the catalog lets the partition point there.  Whoever reads
the table sees a partition's old rows or its new ones, and a job that stops at any point leaves
one of the two.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP_SECONDS = 6 * 3600


class PartitionedTable:
    """The catalog table `name` (`database.table`), partitioned by the text column `by`.

    Its files lie below `root`.  Folders that this object wrote are deleted `keep_seconds` after
    their rows were replaced, so queries must not run longer than that.  Those of earlier
    runs stay.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, schema: T.StructType, by: str,
                 keep_seconds: float = KEEP_SECONDS):
        self.spark, self.name, self.root, self.by, self.keep_seconds = spark, name, root, by, keep_seconds
        self.columns = [f.name for f in schema.fields if f.name != by]
        self._own: dict[str, str] = {}
        self._replaced: list[tuple[float, str]] = []
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != by)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            spark.sql(f"CREATE TABLE {name} ({columns}, `{by}` string) USING parquet PARTITIONED BY (`{by}`) "
                      f"LOCATION '{root}/unplaced'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def values(self) -> list[str]:
        """The partitions that the table has, in order."""
        return sorted(row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect())

    def replace(self, df: DataFrame, emptied: Iterable[str] = ()) -> list[str]:
        """Replace every partition that `df` has rows of, the last value first, and drop those of
        `emptied` that it has none of.  `df` may read this table.  Returns the replaced values."""
        folder = f"{self.root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.columns, self.by).write.partitionBy(self.by).parquet(folder)
        present = set(self.values())
        written = {name.split("=", 1)[1]: f"{folder}/{name}" for name in self._folders(folder) if "=" in name}
        for value, place in sorted(written.items(), reverse=True):
            if value in present:
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION (`{self.by}`='{value}') SET LOCATION '{place}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION (`{self.by}`='{value}') LOCATION '{place}'")
            self._retire(value)
            self._own[value] = place
        for value in (set(emptied) & present) - written.keys():
            self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION (`{self.by}`='{value}')")
            self._retire(value)
        self._sweep()
        return sorted(written)

    def _folders(self, path: str) -> list[str]:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in fs.listStatus(place)]

    def _retire(self, value: str) -> None:
        if value in self._own:
            self._replaced.append((time.monotonic(), self._own.pop(value)))

    def _sweep(self) -> None:
        """Delete the folders made by this object whose time is over."""
        while self._replaced and time.monotonic() - self._replaced[0][0] >= self.keep_seconds:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._replaced.pop(0)[1])
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def day_text(time_col: str) -> F.Column:
    """The day of a time as a partition value; rows without a time share one partition."""
    return F.coalesce(F.date_format(time_col, "yyyy-MM-dd"), F.lit("none"))
