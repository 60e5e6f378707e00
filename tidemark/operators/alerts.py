"""Stateful alerts and timers per key.

* ``jump_alert`` - consecutive values of a key differ by more than a limit.
* ``delayed_notices`` - one notice per key and due time (row time + delay).
* ``rising_alert`` - a level keeps rising for a duration with no flat or
  falling reading.  A rise arms a timer unless one is armed, a non-rise
  disarms it, a firing timer alerts and disarms; a timer due at ``t`` fires
  before a reading at ``t``, and armed timers fire at end of input.

The previous / next rows come from the bucketed neighbour plan.  The timer
chain of ``rising_alert`` is sequential inside each run of rises, so each run
is folded by itself; it is bounded by the key's rising streak, not by the key's
size.  Runs are found in each range of ``seq`` by itself, and a small summary of
the ranges joins those that cross an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import BUCKET, _key_columns, plan_buckets, with_neighbors


def pair_with_previous(df: DataFrame, keys: list[str], fields: list[str],
                       order: list[str] | None = None) -> DataFrame:
    """Add ``prev_1``, the previous row's ``fields`` per key in ``order``."""
    return with_neighbors(df, keys, order or ["seq"], fields, before=1)


def jump_alert(df: DataFrame, keys: list[str], value: str = "vc", limit: int = 10
               ) -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by more
    than ``limit``; null values neither alert nor become the previous value."""
    near = pair_with_previous(df.where(F.col(value).isNotNull()), keys, [value])
    prev = near["prev_1"][value]
    return (near.where(prev.isNotNull() & (F.abs(F.col(value) - prev) > limit))
            .withColumn(f"prev_{value}", prev).drop("prev_1"))


def delayed_notices(df: DataFrame, keys: list[str], due: "F.Column", name: str) -> DataFrame:
    """One notice per distinct (key, due time)."""
    return df.select(*keys, due.alias(name)).distinct()


def _alarms(readings: Column, delay: int) -> Column:
    """Due times of the timers that fire among the readings of one run, in order.

    Readings are structs with ``t`` and ``rise``; a timer still armed after the
    last one fires.
    """
    none = F.lit(None).cast("long")

    def step(state, reading):
        fires = state.armed.isNotNull() & (reading.t >= state.armed)
        armed = F.when(~fires, state.armed)
        return F.struct(F.when(reading.rise, F.coalesce(armed, reading.t + delay)).alias("armed"),
                        F.when(fires, F.concat(state.fired, F.array(state.armed))).otherwise(state.fired).alias("fired"))

    return F.aggregate(
        readings, F.struct(none.alias("armed"), F.array().cast("array<long>").alias("fired")), step,
        lambda state: F.when(state.armed.isNull(), state.fired).otherwise(F.concat(state.fired, F.array(state.armed))))


def rising_alert(df: DataFrame, key: str, time: str, value: str = "vc",
                 duration_s: int = 5) -> DataFrame:
    """Alerts ``(key, alert_time)`` when a level rises for ``duration_s`` seconds.

    Rows are taken per key in ``seq`` order with null values skipped; ``time``
    is a timestamp column.  A key's first reading counts as a rise.
    """
    base = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("_key"), "seq", F.unix_micros(F.col(time)).alias("_t"), F.col(value).alias("_v"))
    rows, kcols = _key_columns(plan_buckets(base, "seq").assign(base), ["_key"])

    # A run starts with a reading that doesn't rise, and is known by that reading's seq.
    order = Window.partitionBy(*kcols, BUCKET).orderBy("seq")
    rows = rows.withColumn("_falls", F.col("_v") <= F.lag("_v").over(order)).withColumn(
        "_run", F.max(F.when(F.col("_falls"), F.col("seq"))).over(order))

    # The first reading of a range is compared with the last one before it.
    ranges = Window.partitionBy(*kcols).orderBy(BUCKET)
    edges = (rows.groupBy(*kcols, BUCKET).agg(
        F.min("seq").alias("_first"), F.min_by("_v", "seq").alias("_first_v"), F.max_by("_v", "seq").alias("_last_v"),
        F.max("_run").alias("_last_run"))
        .withColumn("_before", F.lag("_last_v").over(ranges))
        .withColumn("_head", F.when(F.col("_before").isNull() | (F.col("_first_v") <= F.col("_before")), F.col("_first")))
        .withColumn("_open", F.max(F.coalesce("_last_run", "_head")).over(ranges.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*kcols, BUCKET, "_first", "_before", "_head", "_open"))
    rows = rows.join(edges, [*kcols, BUCKET]).withColumn("_run", F.coalesce("_run", "_head", "_open"))
    first_of_key = F.col("_before").isNull() & (F.col("seq") == F.col("_first"))
    rises = first_of_key | (F.col("_run") != F.col("seq"))

    # The reading that ends a run also tells whether its timer fired before.
    reading = F.struct("seq", F.col("_t").alias("t"), rises.alias("rise"))
    rows = rows.withColumn("_ended", F.coalesce(F.lag("_run").over(order), F.col("_open")))
    ended = F.when(~rises, F.col("_ended"))
    runs = rows.select("_key", F.explode(F.array(
        F.struct(F.col("_run").alias("run"), reading.alias("reading")),
        F.struct(ended.alias("run"), reading.alias("reading")))).alias("_r")).where("_r.run IS NOT NULL")
    alarms = runs.groupBy("_key", "_r.run").agg(F.sort_array(F.collect_list("_r.reading")).alias("_readings"))
    return alarms.select(F.col("_key").alias(key), F.explode(_alarms(F.col("_readings"), duration_s * 1_000_000)).alias(
        "alert_us")).select(key, F.timestamp_micros("alert_us").alias("alert_time"))
