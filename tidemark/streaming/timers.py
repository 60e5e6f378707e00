"""Timer-driven stream jobs built on the keyed-process runner."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import KeyedProcess, KeyState, RisingLevelAlert, SilentKeys, run_keyed
from .jobs import CHECKPOINT, _exists, _run

#: Later than any row: the time of the row that ends an input.
END = dt.datetime(9999, 1, 1)


class DelayedNotice(KeyedProcess):
    """Registers a timer at each row's time plus ``delay_us`` and emits
    ``(key, due)`` when it fires, once per due time: fired due times are kept
    in the map state, so a later request for the same time is ignored."""

    def __init__(self, delay_us: int):
        self.delay_us = delay_us

    def process(self, key, row, state: KeyState):
        due = row.t_us + self.delay_us
        if due not in state.mapping:
            state.register_timer(due)
        return []

    def on_timer(self, key, due, state):
        if state.watermark is not None:
            state.mapping = {d: 1 for d in state.mapping if d - self.delay_us > state.watermark}
        state.mapping[due] = 1
        return [(key, due)]


def delayed_notices_table(df: DataFrame, key: str, time: str, delay_s: int) -> DataFrame:
    """Batch form: every (key, time + delay) notice; end of input fires all."""
    rows = df.select(key, "seq", F.unix_micros(F.col(time)).alias("t_us"))
    out = run_keyed(rows, key, DelayedNotice(delay_s * 1_000_000), "t_us",
                    f"{key} STRING, due_us BIGINT", ["seq", "t_us"])
    return out.select(key, F.timestamp_micros("due_us").alias("fire_time"))


def delayed_notices_stream(df: DataFrame, key: str, time: str, delay_s: int,
                           watermark: str = "0 seconds") -> DataFrame:
    """Stream form: a notice is emitted when the watermark passes its due time.

    Spark drops rows already behind the watermark before they reach the
    state, so ``watermark`` should cover the feed's disorder.
    """
    rows = (df.withWatermark(time, watermark)
            .select(key, "seq", time, F.unix_micros(F.col(time)).alias("t_us")))
    out = run_keyed(rows, key, DelayedNotice(delay_s * 1_000_000), "t_us",
                           f"{key} STRING, due_us BIGINT", ["seq", "t_us", time])
    return out.select(key, F.timestamp_micros("due_us").alias("fire_time"))


def rising_alerts_stream(df: DataFrame, key: str, time: str, duration_s: int = 5,
                         watermark: str = "0 seconds") -> DataFrame:
    """The rising-level alert on a stream of readings.

    ``time`` is the arrival timestamp, which only grows, so a zero watermark
    delay loses nothing; a timer fires when a later reading of the key
    arrives or when the watermark passes it.  Readings with a null level are
    skipped.
    """
    rows = (df.where(F.col("vc").isNotNull()).withWatermark(time, watermark)
            .select(key, "seq", "vc", time, F.unix_micros(F.col(time)).alias("t_us")))
    out = run_keyed(rows, key, RisingLevelAlert(duration_s * 1_000_000), "t_us",
                           f"{key} STRING, alert_us BIGINT", ["seq", "vc", "t_us", time])
    return out.select(key, F.timestamp_micros("alert_us").alias("alert_time"))


def run_to_end(rows: DataFrame, time: str, delay: str, build, output: str, finish: bool = True,
               timeout_s: int | None = None) -> DataFrame:
    """Run ``build(rows)``, a stream with event-time timers, over all that has arrived.

    Timers wait for the watermark, which the last rows of an input never
    pass by themselves.  With ``finish``, the end of input is put into the
    stream as a row later than any other, so that the timers still set fire
    too; nothing can follow after that.  Without it, state and timers wait in
    the checkpoint for the next run with the same ``output``.

    The file sink commits each batch once.  Returns what was written.
    """
    spark = rows.sparkSession
    ends, sink = os.path.join(output, "end_of_input"), os.path.join(output, "result")
    if not _exists(spark, ends):
        spark.createDataFrame([], rows.schema).write.parquet(ends)
    # The filter on the time itself stays behind the watermark.
    all_rows = rows.unionByName(spark.readStream.schema(rows.schema).parquet(ends)).withWatermark(time, delay)
    found = build(all_rows.where(F.col(time) < F.lit(END)))

    def run():
        _run(found.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)

    run()
    if finish:
        (spark.createDataFrame([(END,)], f"{time} TIMESTAMP")
         .select(*[F.col(f.name) if f.name == time else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in rows.schema]).write.mode("append").parquet(ends))
        run()
    return spark.read.schema(found.schema).parquet(sink)


SILENCES = "{key} STRING, fire_us BIGINT, cnt BIGINT, top3 ARRAY<INT>, levels BIGINT"


def silent_keys(df: DataFrame, key: str, time: str, silence_s: int = 5) -> DataFrame:
    """Report each key that gets no row for ``silence_s`` seconds, from a table or a stream.

    ``df`` needs ``seq``, ``vc`` and, if it is a stream, a watermark on ``time``.
    Returns the key, ``fire_time``, ``cnt`` (rows since the last report), ``top3``
    and ``levels`` (their greatest and their number of different ``vc``).
    """
    rows = df.select(key, "seq", "vc", time, F.unix_micros(F.col(time)).alias("t_us"))
    found = run_keyed(rows, key, SilentKeys(silence_s * 1_000_000), "t_us", SILENCES.format(key=key),
                      ["seq", "vc", "t_us", time])
    return found.select(key, F.timestamp_micros("fire_us").alias("fire_time"), "cnt", "top3", "levels")
