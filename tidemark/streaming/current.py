"""Tables of current values that a stream keeps on shared storage.

Each batch writes the rows that it changed.  Every few batches the changes are
folded into a snapshot, so reading the table takes one snapshot and a few
changes, after ten batches as after a thousand.  A replayed batch replaces its
own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"


class CurrentTable:
    """The latest row of each key.

    ``ddl`` lists the columns, ``keys`` those that identify a row (null is a key
    like any other; without keys the table has one row).  A batch may write
    each key once.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, keys: list[str], every: int = 10):
        self.spark, self.folder, self.keys, self.every = spark, folder, keys, every
        self.ddl = f"{ddl}, {VERSION} BIGINT"
        self.columns = spark.createDataFrame([], ddl).columns

    def _path(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.folder, kind, f"batch_id={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new rows of one batch, and a snapshot when one is due."""
        rows.select(*self.columns, F.lit(batch_id).cast("long").alias(VERSION)).write.mode("overwrite").parquet(
            self._path("changes", batch_id))
        if (batch_id + 1) % self.every == 0:
            self._latest(batch_id - self.every, batch_id).write.mode("overwrite").parquet(
                self._path("snapshots", batch_id))

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.ddl).parquet(self._path("changes", batch_id)).select(self.columns)

    def read(self, batch_id: int, more: DataFrame | None = None) -> DataFrame:
        """The table as it was after a batch (-1: empty), with rows of ``more`` in place of its own."""
        snapshot = (batch_id + 1) // self.every * self.every - 1
        return self._latest(snapshot, batch_id, more).select(self.columns)

    def _latest(self, snapshot: int, batch_id: int, more: DataFrame | None = None) -> DataFrame:
        paths = [self._path("snapshots", snapshot)] if snapshot >= 0 else []
        paths += [self._path("changes", b) for b in range(max(snapshot, -1) + 1, batch_id + 1)]
        rows = (self.spark.read.schema(self.ddl).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.ddl))
        if more is not None:
            rows = rows.unionByName(more.select(*self.columns, F.lit(batch_id + 1).cast("long").alias(VERSION)))
        elif len(paths) < 2:
            return rows
        values = [c for c in self.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, VERSION), VERSION).alias("_r"))
        return latest.where("_r IS NOT NULL").select(*self.keys, *(F.col(f"_r.{v}") for v in [*values, VERSION]))

    def last_batch(self) -> int:
        """The last batch that wrote to the table; -1 if none has."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, "changes"))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return -1
        return max((int(f.getPath().getName().split("=")[1]) for f in fs.listStatus(path)), default=-1)
