"""Results of streams that change, as records that take back what they said before.

``+I`` brings in a value, ``-U`` and ``+U`` replace one, ``-D`` takes it out.
Applying all records in order leaves the current values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import KeyedProcess, run_keyed
from ..plans.ordered import running
from .jobs import CHECKPOINT, _run


class StatusMoves(KeyedProcess):
    """Each change of a key's status: that of its row with the greatest time so
    far, of several the last to arrive.  State is that row only."""

    value_type, item_type, mapping_types, timed = "STRUCT<ts: BIGINT, seq: BIGINT, status: STRING>", None, None, False

    def process(self, key, row, state):
        old = state.value
        if old is not None and (row.ts, row.seq) < (old[0], old[1]):
            return []
        state.value = (row.ts, row.seq, row.status)
        return [] if old is not None and old[2] == row.status else [(row.seq, old and old[2], row.status)]


def status_board_stream(rows: DataFrame, key: str, output: str, timeout_s: int | None = None) -> DataFrame:
    """How many keys are in each status, as a stream of changes.

    ``rows`` is a stream with ``key``, ``seq``, ``ts`` and ``status``.  Moves from one
    status to another come from per-key state.  Each batch adds them to the
    counts that the batch before left, so a status that a third of all keys
    have needs no task of its own, and a replayed batch replaces its own records.

    Returns the messages published: ``seq`` (of the row that caused the change),
    ``op``, ``status`` and ``orders``, the count that is brought in or taken back.
    """
    spark = rows.sparkSession
    moves = run_keyed(rows, key, StatusMoves(), "ts", "seq BIGINT, old STRING, new STRING", ["seq", "ts", "status"])
    folder = lambda kind, batch_id: os.path.join(output, kind, f"batch_id={batch_id}")
    counts_ddl = "status STRING, orders BIGINT"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Written first, as every use of a stateful batch would run its state anew.
        batch.write.mode("overwrite").parquet(folder("moves", batch_id))
        moved = spark.read.schema(batch.schema).parquet(folder("moves", batch_id))
        steps = moved.select("seq", F.explode(F.array(
            F.struct(F.col("old").alias("status"), F.lit(-1).cast("long").alias("step")),
            F.struct(F.col("new").alias("status"), F.lit(1).cast("long").alias("step")))).alias("s")).select(
            "seq", "s.*").where("status IS NOT NULL")
        before = (spark.read.schema(counts_ddl).parquet(folder("counts", batch_id - 1)) if batch_id
                  else spark.createDataFrame([], counts_ddl))
        (before.unionAll(steps.select("status", "step")).groupBy("status").agg(F.sum("orders").alias("orders"))
         .write.mode("overwrite").parquet(folder("counts", batch_id)))
        changed = running(steps, ["status"], ["seq"], {"so_far": ("sum", F.col("step"))}).join(before, "status", "left")
        now = F.coalesce("orders", F.lit(0)) + F.col("so_far")
        then = now - F.col("step")
        record = lambda op, n: F.struct(F.lit(op).alias("op"), n.alias("orders"))
        records = F.when(then == 0, F.array(record("+I", now))).when(now == 0, F.array(record("-D", then))).otherwise(
            F.array(record("-U", then), record("+U", now)))
        (changed.select("seq", "status", F.explode(records).alias("r")).select("seq", "r.op", "status", "r.orders")
         .write.mode("overwrite").json(folder("messages", batch_id)))

    _run(moves.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)
    return spark.read.schema("seq BIGINT, op STRING, status STRING, orders BIGINT").json(
        os.path.join(output, "messages")).drop("batch_id")


class SumChanges(KeyedProcess):
    """Each change of a key's running sum.  State is the sum that was last published."""

    item_type, mapping_types, timed = None, None, False

    def process(self, key, row, state):
        if row.vc is None:
            return []
        old, new = state.value, (state.value or 0) + row.vc
        state.value = new
        if old is None:
            return [(key, row.seq, "+I", new, True)]
        return [] if new == old else [(key, row.seq, "-U", old, False), (key, row.seq, "+U", new, True)]


def sums_stream(rows: DataFrame, key: str, output: str, timeout_s: int | None = None) -> DataFrame:
    """The running sum of ``vc`` per key as changes, like
    :func:`tidemark.operators.aggregates.changelog` for a stream.

    ``retract`` is false only for ``-U``.  The file sink commits each batch once.
    """
    found = run_keyed(rows, key, SumChanges(), "ts", f"{key} STRING, seq BIGINT, op STRING, vc_sum BIGINT, retract BOOLEAN",
                      ["seq", "ts", "vc"])
    sink = os.path.join(output, "changes")
    _run(found.writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)
    return rows.sparkSession.read.schema(found.schema).parquet(sink)
