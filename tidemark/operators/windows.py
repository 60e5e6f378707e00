"""Tumbling, sliding and session windows in event time and processing time.

Event time here is an epoch-seconds column; windows are ``[start, end)`` and
aligned to the epoch.  Tumbling and sliding windows are grouping columns, so
each is one ``groupBy`` with partial aggregation.  Sessions are built in each
range of a key's times by itself; a small summary of the ranges then joins
those that cross an edge, so a hot key never sits in one task.  Processing-time forms take a timestamp column (a stored arrival
time in batch, ``current_timestamp()`` in live streams).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import floor_window_start
from ..plans.ordered import BUCKET, _key_columns, plan_buckets
from ..session import ship_package


def assign_tumble(df: DataFrame, time: str, size: int) -> DataFrame:
    """Add ``window_start`` / ``window_end`` of the tumbling window of each row."""
    start = floor_window_start(F.col(time), size)
    return df.withColumn("window_start", start).withColumn("window_end", start + size)


def tumble(df: DataFrame, keys: list[str], time: str, size: int,
           aggs: list[Column]) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window of ``size`` seconds."""
    return (assign_tumble(df, time, size)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def assign_slide(df: DataFrame, time: str, size: int, slide: int) -> DataFrame:
    """One row per (row, window) for every sliding window holding the row.

    Windows start at multiples of ``slide`` and last ``size``; a row at ``t``
    lies in every window with ``start <= t < start + size``.
    """
    last_start = floor_window_start(F.col(time), slide)
    n = -(-size // slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last_start - i * slide)
    return (df.withColumn("window_start", F.explode(starts))
            .where(F.col(time) < F.col("window_start") + size)
            .withColumn("window_end", F.col("window_start") + size))


def slide(df: DataFrame, keys: list[str], time: str, size: int, step: int,
          aggs: list[Column]) -> DataFrame:
    """Aggregate per key and sliding window (``size`` long, every ``step``)."""
    return (assign_slide(df, time, size, step)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def time_window(df: DataFrame, keys: list[str], time: str, size: str,
                aggs: list[Column], step: str | None = None) -> DataFrame:
    """Aggregate per key and window of a timestamp column (processing time).

    Uses Spark's ``window`` grouping, which works unchanged on streams with a
    watermark.  Returns ``window_start`` and ``window_end`` timestamps.
    """
    win = F.window(time, size, step) if step else F.window(time, size)
    out = df.groupBy(*keys, win.alias("_w")).agg(*aggs)
    measures = [c for c in out.columns if c not in keys and c != "_w"]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *measures)


def with_session(df: DataFrame, keys: list[str], time: str, gap: int | str) -> DataFrame:
    """Add ``session_start``, the first time of each row's session, and ``_end``.

    ``df`` needs ``seq``.  A session breaks where a row comes more than the gap after the end of
    everything before it (rows exactly one gap apart stay together).  ``gap``
    is a constant or the name of a per-row gap column; each row then spans
    ``[time, time + gap)``, up to ``_end``, and spans that overlap or touch merge.
    """
    gap_col = F.col(gap) if isinstance(gap, str) else F.lit(gap)
    spans = df.withColumn("_end", F.col(time) + gap_col)
    rows, kcols = _key_columns(plan_buckets(spans, time).assign(spans), keys)

    # Sessions of each range by itself, known by their first time.
    order = Window.partitionBy(*kcols, BUCKET).orderBy(time, "seq")
    before, so_far = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    reach = F.max("_end").over(before)
    rows = rows.withColumn("_breaks", reach.isNull() | (F.col(time) > reach)).withColumn(
        "_start", F.max(F.when(F.col("_breaks"), F.col(time))).over(so_far))

    # How far earlier ranges reach, and the session that is open there.
    earlier = Window.partitionBy(*kcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edges = (rows.groupBy(*kcols, BUCKET).agg(F.max("_end").alias("_far"), F.max("_start").alias("_last"))
             .withColumn("_reached", F.max("_far").over(earlier))
             .withColumn("_open", F.max(F.when(
                 F.col("_reached").isNull() | (F.col("_last") > F.col("_reached")), F.col("_last"))).over(earlier))
             .drop("_far", "_last"))
    start = F.when(F.col("_start") <= F.col("_reached"), F.col("_open")).otherwise(F.col("_start"))
    return rows.join(edges, [*kcols, BUCKET]).select(*df.columns, "_end", start.alias("session_start"))


def sessions(df: DataFrame, keys: list[str], time: str, gap: int | str,
             aggs: list[Column]) -> DataFrame:
    """Aggregate per key and session, as :func:`with_session` finds them.

    Returns ``session_start`` (first time) and ``session_end`` (greatest span end).
    """
    return (with_session(df, keys, time, gap).groupBy(*keys, "session_start")
            .agg(F.max("_end").alias("session_end"), *aggs))


def time_sessions(df: DataFrame, keys: list[str], time: str, gap_seconds: int | str,
                  aggs: list[Column]) -> DataFrame:
    """``sessions`` on a timestamp column, at microsecond precision."""
    micros = df.withColumn("_t_us", F.unix_micros(F.col(time)))
    if isinstance(gap_seconds, str):
        micros = micros.withColumn("_gap_us", F.col(gap_seconds).cast("long") * 1_000_000)
        gap: int | str = "_gap_us"
    else:
        gap = int(gap_seconds) * 1_000_000
    out = sessions(micros, keys, "_t_us", gap, aggs)
    return (out.withColumn("session_start", F.timestamp_micros("session_start"))
            .withColumn("session_end", F.timestamp_micros("session_end")))


def window_apply(df: DataFrame, keys: list[str], time: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` over all rows of each (key, tumbling window) group.

    ``fn`` receives a pandas DataFrame holding one or more *complete* groups -
    columns ``keys``, ``window_start``, ``window_end`` and the rest of the
    row, sorted by group and then ``seq`` - and returns rows matching
    ``schema``; :func:`per_group` adapts a function of a single group.  A
    group holds one key's rows of one window, so its size is bounded by the
    window length, not by the key.

    Rows are hash-partitioned by (key, window) and sorted inside each
    partition; one Arrow-batched pass hands complete groups to ``fn``,
    carrying a group that straddles two batches into the next.  Functions
    that work on many groups at once (a pandas ``groupby``) avoid a Python
    call per group.
    """
    win = F.window(time, size)
    group_cols = [*keys, "window_start", "window_end"]
    grouped = df.withColumn("_w", win).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        *[c for c in df.columns if c not in keys])
    ordered = grouped.repartition(*group_cols).sortWithinPartitions(*group_cols, "seq")

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            is_last = pd.Series(True, index=pdf.index)
            for c in group_cols:
                is_last &= pdf[c] == last[c]
            carry = pdf[is_last].reset_index(drop=True)
            done = pdf[~is_last]
            if not done.empty:
                yield fn(done.reset_index(drop=True))
        if carry is not None and not carry.empty:
            yield fn(carry)

    ship_package(df.sparkSession)
    return ordered.mapInPandas(run, schema)


def per_group(fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], group_cols: list[str]
              ) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adapt ``fn(key_values, rows)`` of one group to :func:`window_apply`."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        outs = [fn(k, g) for k, g in pdf.groupby(group_cols, sort=False)]
        return pd.concat(outs, ignore_index=True)

    return run
