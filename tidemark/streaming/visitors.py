"""Unique visitors on a stream of page views, counted exactly.

Who has been seen is kept as a table of current values; each batch meets it
once, after its own views were grouped by user.  So a user with a large share of
all views adds one row a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import running
from .current import CurrentTable
from .jobs import CHECKPOINT, _run


def running_visitors_stream(views: DataFrame, output: str, timeout_s: int | None = None) -> DataFrame:
    """Each page view with the number of different users up to it, in arrival order.

    ``views`` is a stream with ``seq`` and ``user_id`` that arrives in order of
    ``seq``.  A null ``user_id`` is no visitor.  A run with the same ``output`` goes
    on where the last one ended.  Returns ``seq``, ``user_id`` and ``uv``.
    """
    spark = views.sparkSession
    seen = CurrentTable(spark, os.path.join(output, "seen"), "user_id BIGINT, seq BIGINT", ["user_id"])
    total = CurrentTable(spark, os.path.join(output, "total"), "uv BIGINT", [])
    folder, ddl = os.path.join(output, "views"), "seq BIGINT, user_id BIGINT, uv BIGINT"

    def process(batch: DataFrame, batch_id: int) -> None:
        first = batch.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("seq").alias("seq"))
        seen.write(first.join(seen.read(batch_id - 1), "user_id", "left_anti"), batch_id)
        new = seen.changes(batch_id)
        before = total.read(batch_id - 1).first()
        before = before.uv if before else 0
        total.write(new.agg((F.count("*") + before).alias("uv")), batch_id)
        marked = batch.select("seq", "user_id").join(new.withColumn("_new", F.lit(1)), ["user_id", "seq"], "left")
        counted = running(marked, [], ["seq"], {"uv": ("count", F.col("_new"))})
        counted.select("seq", "user_id", (F.col("uv") + before).alias("uv")).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch_id={batch_id}"))

    _run(views.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)
    if seen.last_batch() < 0:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(folder).drop("batch_id")


def visitors_so_far_stream(views: DataFrame, output: str, day: int = 86400, step: int = 600,
                           timeout_s: int | None = None) -> DataFrame:
    """Page views and unique visitors since the start of the day, for every ``step`` seconds of it.

    ``views`` is a stream with ``ts`` (epoch seconds) and ``user_id``.  For each user
    and day only the first step with a view is kept.  A late view may move it
    forward, which changes the counts of two steps.  Nothing is too late.

    Each batch publishes those rows that it changed, in ``output/published``.  A day
    has all its rows from its first view on.  Returns the current rows:
    ``window_start``, ``window_end``, ``pv`` and ``uv``.
    """
    spark = views.sparkSession
    table = lambda name, ddl, keys: CurrentTable(spark, os.path.join(output, name), ddl, keys)
    first = table("first", "day BIGINT, user_id BIGINT, step INT, moved_from INT", ["day", "user_id"])
    steps = table("steps", "day BIGINT, step INT, pv BIGINT, uv BIGINT", ["day", "step"])
    published = table("published", "window_start BIGINT, window_end BIGINT, pv BIGINT, uv BIGINT",
                      ["window_start", "window_end"])
    in_day = F.pmod("ts", F.lit(day))

    def process(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy((F.col("ts") - in_day).alias("day"), "user_id",
                                F.floor(in_day / step).cast("int").alias("step")).agg(F.count("*").alias("pv")).persist()
        earliest = counted.where("user_id IS NOT NULL").groupBy("day", "user_id").agg(F.min("step").alias("step"))
        known = first.read(batch_id - 1).select("day", "user_id", F.col("step").alias("moved_from"))
        first.write(earliest.join(known, ["day", "user_id"], "left").where("moved_from IS NULL OR step < moved_from"),
                    batch_id)
        moved = first.changes(batch_id)
        change = (counted.selectExpr("day", "step", "pv", "0L AS uv")
                  .unionAll(moved.selectExpr("day", "step", "0L", "1L"))
                  .unionAll(moved.where("moved_from IS NOT NULL").selectExpr("day", "moved_from", "0L", "-1L"))
                  .groupBy("day", "step").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")))
        before = steps.read(batch_id - 1).select("day", "step", F.col("pv").alias("pv0"), F.col("uv").alias("uv0"))
        steps.write(change.join(before, ["day", "step"], "left").select(
            "day", "step", *((F.col(c) + F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in ("pv", "uv"))), batch_id)
        counted.unpersist()

        # A day has few steps, so its sums are cheap; only rows that differ are published.
        days = steps.changes(batch_id).select("day").distinct()
        every = days.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(-(-day // step) - 1))))
        so_far = every.join(steps.read(batch_id), ["day", "step"], "left").selectExpr(
            "day AS window_start", f"day + least((step + 1L) * {step}L, {day}L) AS window_end",
            "coalesce(sum(pv) OVER (PARTITION BY day ORDER BY step), 0) AS pv",
            "coalesce(sum(uv) OVER (PARTITION BY day ORDER BY step), 0) AS uv")
        same = published.read(batch_id - 1)
        published.write(so_far.join(same, published.columns, "left_anti"), batch_id)

    _run(views.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)
    return published.read(published.last_batch())
