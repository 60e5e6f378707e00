"""Time windows and sessions on streams with Spark's windowed aggregation.

Grouping by ``window`` or ``session_window`` on a watermarked timestamp keeps
partial aggregates in the state store; in append mode each window is emitted
once, when the watermark passes its end, and its state is dropped.  With
arrival (processing) time the timestamps only grow, so a small watermark
delay loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_aggregates_stream(df: DataFrame, keys: list[str], time: str, size: str,
                             aggs: list[Column], step: str | None = None,
                             watermark: str = "0 seconds") -> DataFrame:
    """Per key and tumbling (or sliding, with ``step``) window of ``time``."""
    win = F.window(time, size, step) if step else F.window(time, size)
    out = df.withWatermark(time, watermark).groupBy(*keys, win.alias("_w")).agg(*aggs)
    measures = [c for c in out.columns if c not in keys and c != "_w"]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *measures)


def session_aggregates_stream(df: DataFrame, keys: list[str], time: str, gap: str | Column,
                              aggs: list[Column], watermark: str = "0 seconds") -> DataFrame:
    """Per key and session of ``time`` with a fixed or per-row gap."""
    out = (df.withWatermark(time, watermark)
           .groupBy(*keys, F.session_window(time, gap).alias("_s")).agg(*aggs))
    measures = [c for c in out.columns if c not in keys and c != "_s"]
    return out.select(*keys, F.col("_s.start").alias("session_start"),
                      F.col("_s.end").alias("session_end"), *measures)
