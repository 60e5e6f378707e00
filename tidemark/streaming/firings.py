"""Event-time windows on a stream that fire when they close and again for each late row.

A row's window is judged by the greatest time of all earlier rows, whatever
their key and whatever batch they came in.  That clock and the counts of the
windows still open are carried from one batch to the next, so the messages
don't depend on how the stream is cut.

Each batch reads the state that the batch before it left, and nothing older: the
clock, one row for each open window, and who was seen in these windows.  It
writes new folders named for the batch, so a batch that is replayed after a
failure replaces its own output and repeats no message.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lateness import classify_lateness
from ..plans.ordered import running
from ..sources.ingest import parse_sensor_lines
from .jobs import CHECKPOINT, _run

COUNTS = ["on_time", "on_time_new", "late", "late_new"]


class _Firings:
    def __init__(self, schema: T.StructType, output: str, keys: list[str], size: int, delay: int, lateness: int,
                 counted: Column, distinct: str | None):
        self.output, self.keys, self.size, self.delay, self.lateness = output, keys, size, delay, lateness
        self.counted, self.distinct, self.window = counted, distinct, [*keys, "window_start"]
        fields = [schema[k] for k in keys] + [T.StructField("window_start", T.LongType())]
        self.state_schema = T.StructType(fields + [T.StructField(c, T.LongType()) for c in [*COUNTS, "since"]])
        self.seen_schema = T.StructType(fields + [schema[distinct]]) if distinct else None
        self.message_schema = T.StructType(
            fields + [T.StructField("window_end", T.LongType()), T.StructField("firing", T.IntegerType()),
                      T.StructField("cnt", T.LongType()), T.StructField("uniques", T.LongType())])

    def _folder(self, kind: str, batch_id) -> str:
        return os.path.join(self.output, kind, f"batch_id={batch_id}")

    def _same(self, a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
        return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in columns))

    def clock(self, spark, batch_id: int) -> int | None:
        """The greatest time up to the end of a batch."""
        if batch_id < 0:
            return None
        return spark.read.schema("max_ts BIGINT").parquet(self._folder("clock", batch_id)).first()[0]

    def windows(self, spark, batch_id: int) -> DataFrame:
        """The windows left open by a batch."""
        if batch_id < 0:
            return spark.createDataFrame([], self.state_schema)
        return spark.read.schema(self.state_schema).parquet(self._folder("windows", batch_id))

    def _new(self, spark, rows: DataFrame, windows: DataFrame, batch_id: int) -> DataFrame:
        """The first row of each value of ``distinct`` in each window, unless it was seen in an earlier batch."""
        first = rows.where(F.col(self.distinct).isNotNull()).groupBy(*self.window, self.distinct).agg(
            F.min("seq").alias("seq"))
        since = windows.agg(F.min("since")).first()[0]
        if since is None:
            return first
        seen = spark.read.schema(self.seen_schema).parquet(*(self._folder("seen", b) for b in range(since, batch_id)))
        return first.join(seen, self._same(first, seen, [*self.window, self.distinct]), "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, windows = self.clock(spark, batch_id - 1), self.windows(spark, batch_id - 1)
        rows = classify_lateness(batch, "ts", self.size, self.delay, self.lateness, before).persist()
        try:
            clock = rows.agg(F.greatest(F.max("ts"), F.lit(before).cast("long")).alias("max_ts"))
            clock.coalesce(1).write.mode("overwrite").parquet(self._folder("clock", batch_id))
            now = self.clock(spark, batch_id)
            counted = rows.where(self.counted)
            counted.where("status = 'too_late'").select(batch.columns).write.mode("overwrite").parquet(
                self._folder("late", batch_id))
            accepted = counted.where("status <> 'too_late'")
            still_open = F.lit(now).isNull() | (F.lit(now) - self.delay < F.col("window_start") + self.size + self.lateness)
            marked = accepted.select(*self.window, "seq", "status", F.lit(0).cast("long").alias("new"))
            if self.distinct:
                new = self._new(spark, accepted, windows, batch_id).persist()
                new.where(still_open).select(*self.window, self.distinct).write.mode("overwrite").parquet(
                    self._folder("seen", batch_id))
                marked = marked.drop("new").join(new.select("seq", F.lit(1).cast("long").alias("new")), "seq", "left").fillna(
                    0, ["new"])
            self._publish(marked, windows, before, now, still_open, batch_id)
            if self.distinct:
                new.unpersist()
        finally:
            rows.unpersist()

    def _publish(self, marked, windows, before, now, still_open, batch_id) -> None:
        on_time, one = F.col("status") == "on_time", F.lit(1).cast("long")
        added = marked.groupBy(*self.window).agg(
            F.count(F.when(on_time, 1)).alias("on_time"), F.coalesce(F.sum(F.when(on_time, F.col("new"))), F.lit(0)).alias("on_time_new"),
            F.count(F.when(~on_time, 1)).alias("late"), F.coalesce(F.sum(F.when(~on_time, F.col("new"))), F.lit(0)).alias("late_new"),
            F.lit(batch_id).cast("long").alias("since"))
        total = windows.unionByName(added).groupBy(*self.window).agg(
            *(F.sum(c).alias(c) for c in COUNTS), F.min("since").alias("since")).persist()
        total.where(still_open).write.mode("overwrite").parquet(self._folder("windows", batch_id))
        closed = self.closing(total, before, now)

        late = running(marked.where(~on_time), self.window, ["seq"], {"nth": ("count", one), "nth_new": ("sum", F.col("new"))})
        # What the window held before the first late row of this batch.
        held = windows.select(*self.window, F.col("late").alias("late_before"), F.col("late_new").alias("late_new_before"))
        late = late.join(total, self._same(late, total, self.window)).select(
            *(late[c] for c in self.window), "on_time", "on_time_new", "nth", "nth_new")
        late = late.join(held, self._same(late, held, self.window), "left").select(
            *(late[c] for c in self.window), "on_time", "on_time_new",
            (F.col("nth") + F.coalesce("late_before", F.lit(0))).alias("nth"),
            (F.col("nth_new") + F.coalesce("late_new_before", F.lit(0))).alias("nth_new"))
        again = self._messages(late, F.col("nth") + F.when(F.col("on_time") > 0, 1).otherwise(0),
                               F.col("on_time") + F.col("nth"), F.col("on_time_new") + F.col("nth_new"))
        closed.unionByName(again).write.mode("overwrite").json(self._folder("messages", batch_id))
        total.unpersist()

    def _messages(self, windows: DataFrame, firing: Column, count: Column, uniques: Column) -> DataFrame:
        return windows.select(*self.window, (F.col("window_start") + self.size).alias("window_end"),
                              firing.cast("int").alias("firing"), count.alias("cnt"), uniques.alias("uniques"))

    def closing(self, windows: DataFrame, before: int | None, now: int | None) -> DataFrame:
        """The first firing of windows that closed while the clock went on; without ``now``, of all left open."""
        end = F.col("window_start") + self.size
        due = F.col("on_time") > 0
        if before is not None:
            due &= end > before - self.delay
        if now is not None:
            due &= end <= now - self.delay
        return self._messages(windows.where(due), F.lit(1), F.col("on_time"), F.col("on_time_new"))


def window_firings_stream(rows: DataFrame, output: str, keys: list[str], size: int, delay: int, lateness: int,
                          counted: Column | None = None, distinct: str | None = None, finish: bool = True,
                          timeout_s: int | None = None) -> DataFrame:
    """Publish each firing of each window of ``size`` seconds as a JSON message.

    ``rows`` is a stream with ``seq``, ``ts`` (epoch seconds) and ``keys``.  Rows that
    aren't ``counted`` only move the clock on.  Rules are those of
    :func:`tidemark.operators.lateness.classify_lateness`: a window's rows that are
    on time give one message when it closes, each late row gives another,
    and those too late go to ``output/late``.

    With ``finish``, windows still open when the input ends fire then.  A run
    with the same ``output`` goes on where the last one ended.  Returns the
    messages: ``keys``, ``window_start``, ``window_end``, ``firing`` (from 1),
    ``cnt`` (rows so far) and ``uniques`` (their different values of ``distinct``).
    """
    spark = rows.sparkSession
    job = _Firings(rows.schema, output, keys, size, delay, lateness, F.lit(True) if counted is None else counted, distinct)
    _run(rows.writeStream.foreachBatch(job.process).option("checkpointLocation", os.path.join(output, CHECKPOINT)),
         timeout_s)
    clocks = spark.read.schema("max_ts BIGINT, batch_id BIGINT").parquet(os.path.join(output, "clock"))
    last = clocks.agg(F.max("batch_id")).first()[0]
    clock, windows = job.clock(spark, last), job.windows(spark, last)
    # Replaced after each run: what was open then may have closed since.
    job.closing(windows if finish else windows.limit(0), clock, None).write.mode("overwrite").json(
        os.path.join(output, "messages", "batch_id=-1"))
    return spark.read.schema(job.message_schema).json(os.path.join(output, "messages")).drop("batch_id")


def event_windows_with_lateness(spark: SparkSession, lines: DataFrame, output: str, size: int = 5, delay: int = 3,
                                lateness_s: int = 4, timeout_s: int | None = None) -> DataFrame:
    """The whole late-data job on a stream of sensor lines.

    Lines are parsed, invalid ones dropped, and every window of a sensor is
    published when it closes and again for each late row.  Returns the final
    count per (id, window).
    """
    rows = parse_sensor_lines(lines).where("valid").select("seq", "id", "ts", "vc")
    messages = window_firings_stream(rows, output, ["id"], size, delay, lateness_s, timeout_s=timeout_s)
    return messages.groupBy("id", "window_start", "window_end").agg(F.max("cnt").alias("cnt"))


def closed_window_counts(spark: SparkSession, readings: DataFrame, output: str, size: int = 5, delay: int = 3,
                         timeout_s: int | None = None) -> DataFrame:
    """Event-time window counts per sensor, each window published once, when closed."""
    messages = window_firings_stream(readings.select("seq", "id", "ts"), output, ["id"], size, delay, 0,
                                     timeout_s=timeout_s)
    return messages.select("id", "window_start", "window_end", "cnt")
