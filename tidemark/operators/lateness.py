"""Watermarks and late data, computed exactly from arrival order.

The watermark a row meets is fixed by the greatest event time among all rows
that arrived before it (over all keys), minus the allowed disorder.  That is
a global running maximum in ``seq`` order, computed with the range-bucketed
prefix plan (no unpartitioned window).  With it every row is classified:

* on time: the first row, or ``m - delay < end`` of its window;
* late: ``end <= m - delay < end + lateness`` - the window fires again;
* too late: everything else, sent to a side output.

Because the maximum is advanced after every row, the result does not depend
on how a stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_window_start
from ..plans.ordered import running


def watermark_audit(df: DataFrame, time: str = "ts", delay_s: int = 3) -> DataFrame:
    """Each row with the greatest earlier event time, its watermark in
    milliseconds (``max * 1000 - delay - 1``) and how far behind it is."""
    out = running(df, [], ["seq"], {"max_ts_before": ("max", F.col(time))}, inclusive=False)
    m = F.col("max_ts_before")
    return (out.withColumn("watermark_ms", m * 1000 - delay_s * 1000 - 1)
            .withColumn("behind_s", m - F.col(time)))


def classify_lateness(df: DataFrame, time: str = "ts", size: int = 5, delay: int = 3,
                      lateness: int = 0, initial_max: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``max_ts_before`` and ``status``
    (``on_time``, ``late`` or ``too_late``) for tumbling event-time windows.

    ``initial_max`` is the greatest event time of rows that arrived before
    ``df`` (a stream's earlier micro-batches), if any.
    """
    audited = running(df, [], ["seq"], {"max_ts_before": ("max", F.col(time))},
                      inclusive=False)
    if initial_max is not None:
        audited = audited.withColumn(
            "max_ts_before", F.greatest(F.col("max_ts_before"), F.lit(int(initial_max))))
    start = floor_window_start(F.col(time), size)
    out = audited.withColumn("window_start", start).withColumn("window_end", start + size)
    wm = F.col("max_ts_before") - delay
    end = F.col("window_end")
    status = (F.when(F.col("max_ts_before").isNull() | (wm < end), F.lit("on_time"))
              .when(wm < end + lateness, F.lit("late"))
              .otherwise(F.lit("too_late")))
    return out.withColumn("status", status)


def window_counts_closed(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per key and window over rows that were on time (the single
    firing of each window when the watermark closes it)."""
    return (classified.where(F.col("status") == "on_time")
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt")))


def lateness_firings(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Every firing of every window under allowed lateness.

    Firing 1 carries the count of on-time rows (if any).  Each late row, in
    arrival order, fires the window again with the count of all accepted rows
    so far.  Once a window's watermark has passed, every later row of it is
    late or too late, so the on-time rows all precede its late rows.  A
    window's group is bounded by the rows of one key in one window.
    """
    grp = [*keys, "window_start", "window_end"]
    on_time = (classified.where(F.col("status") == "on_time").groupBy(*grp)
               .agg(F.count(F.lit(1)).alias("_on")))
    late = classified.where(F.col("status") == "late").select(*grp, "seq")
    w = Window.partitionBy(*grp).orderBy("seq")
    late_ranked = late.withColumn("_r", F.row_number().over(w))
    joined = late_ranked.join(on_time, on=grp, how="left")
    on = F.coalesce(F.col("_on"), F.lit(0))
    late_fire = joined.select(
        *grp, (F.col("_r") + F.when(on > 0, 1).otherwise(0)).cast("int").alias("firing"),
        (on + F.col("_r")).cast("long").alias("cnt"))
    first_fire = on_time.select(*grp, F.lit(1).alias("firing"), F.col("_on").alias("cnt"))
    return first_fire.unionByName(late_fire)


def final_window_counts(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and window, the count of its last firing: on-time plus late rows."""
    return (classified.where(F.col("status") != "too_late")
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt")))
