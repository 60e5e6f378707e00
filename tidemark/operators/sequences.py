"""Event-sequence detection per key.

Patterns of a fixed number of adjacent rows ("three readings above 30 in a
row") are expressed with the next rows of each row, which the bucketed
neighbour plan provides without sending a hot key to one task.  Matches
overlap: every row may start one.  Time bounds are strict
(``last - first < bound``).  At the end of the input every open partial
match expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import plan_buckets, with_neighbors


def next_rows(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
              n: int) -> DataFrame:
    """Add ``next_1 .. next_n`` structs of ``fields`` per key in ``order``."""
    return with_neighbors(df, keys, order, fields, after=n)


def strict_sequence(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                    predicate, stages: int = 3, within: int | None = None,
                    time: str = "ts") -> DataFrame:
    """Rows that start ``stages`` adjacent rows all meeting ``predicate``.

    ``predicate`` maps a column accessor (``lambda name: Column``) to a boolean
    column; a null result fails.  With ``within``, the last stage's ``time``
    minus the first's must be below it.  Adds ``stage_1 .. stage_n`` structs.
    """
    near = next_rows(df, keys, order, fields, stages - 1)
    stage = [F.struct(*[F.col(f) for f in fields])] + [
        F.col(f"next_{i}") for i in range(1, stages)]
    cond = F.lit(True)
    for s in stage:
        cond = cond & F.coalesce(predicate(lambda name, s=s: s[name]), F.lit(False))
    if within is not None:
        cond = cond & ((stage[-1][time] - stage[0][time]) < within)
    out = near.where(cond)
    for i, s in enumerate(stage, start=1):
        out = out.withColumn(f"stage_{i}", s)
    return out.drop(*[f"next_{i}" for i in range(1, stages)])


def sequence_timeouts(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                      predicate, stages: int = 3, within: int = 10,
                      time: str = "ts") -> DataFrame:
    """Partial matches that expire before completing within ``within``.

    A row meeting ``predicate`` starts a partial match that grows over the
    following adjacent rows that meet it and lie within the bound.  It times
    out, with the number of stages reached, when the next row is missing or
    at least ``within`` after the start; it vanishes without output when the
    next row is inside the bound but fails the predicate.
    """
    near = next_rows(df, keys, order, fields, stages - 1)
    start_t = F.col(time)

    def ok(s: Column) -> Column:
        return F.coalesce(predicate(lambda name: s[name]), F.lit(False))

    first_ok = F.coalesce(predicate(lambda name: F.col(name)), F.lit(False))
    # stages reached when the match stops, or 0 when it completes or vanishes
    outcome: Column = F.lit(0)
    for k in range(stages - 1, 0, -1):
        nxt = F.col(f"next_{k}")
        expired = nxt.isNull() | ((nxt[time] - start_t) >= within)
        outcome = F.when(expired, F.lit(k)).when(ok(nxt), outcome).otherwise(F.lit(0))
    out = near.where(first_ok).withColumn("stages", outcome.cast("int")).where(
        F.col("stages") > 0)
    return out.drop(*[f"next_{i}" for i in range(1, stages)])


def fail_bursts(df: DataFrame, keys: list[str], is_fail: Column, within: int = 2,
                time: str = "ts") -> DataFrame:
    """Every stretch of two or more adjacent failures spanning less than ``within``.

    Rows are ordered by (``time``, ``seq``) per key; any other row breaks a
    stretch.  For each failure, the rows after it up to ``within`` later are
    gathered with a range frame (bounded by the time bound), the leading run
    of failures among them gives the possible ends, and each end is a match.
    Returns first / second / last seq and time and the failure count.

    Each key is cut into ranges of ``time``.  A row is also copied into every
    earlier range that holds a time less than ``within`` before it, so every
    match starting in a range finds all its possible ends there; only rows
    native to a range start matches.  A hot key is therefore spread over many
    tasks.
    """
    bucketing = plan_buckets(df, time)
    staged = df.withColumn("_fail", F.coalesce(is_fail, F.lit(False)))
    staged = bucketing.assign(staged, "_own", time)
    # the range holding the earliest possible start of a match ending here;
    # buckets are monotone in time, so every range a start can lie in is
    # between that one and the row's own
    staged = bucketing.assign(staged.withColumn("_start_t", F.col(time) - (within - 1)),
                              "_reach", "_start_t")
    staged = staged.withColumn("_bs", F.sequence(F.least("_reach", "_own"), F.col("_own"))) \
        .withColumn("_b", F.explode("_bs"))
    rec = F.struct(F.col(time).alias("t"), F.col("seq").alias("s"), F.col("_fail").alias("f"))
    w = Window.partitionBy(*keys, "_b").orderBy(time).rangeBetween(0, within - 1)
    ahead = staged.withColumn("_ahead", F.sort_array(F.collect_list(rec).over(w)))
    me_t, me_s = F.col(time), F.col("seq")
    after_me = F.filter("_ahead", lambda x: (x["t"] > me_t) | ((x["t"] == me_t) & (x["s"] > me_s)))
    staged = (ahead.where(F.col("_fail") & (F.col("_b") == F.col("_own")))
              .withColumn("_after", after_me))
    stop = F.array_position(F.transform("_after", lambda x: x["f"]), False)
    run = F.when(stop == 0, F.col("_after")).otherwise(F.slice("_after", 1, stop - 1))
    staged = staged.withColumn("_run", run).where(F.size("_run") > 0)
    exploded = staged.select(*keys, F.col("seq").alias("first_seq"), F.col(time).alias("first_ts"),
                             F.col("_run")[0]["t"].alias("second_ts"),
                             F.posexplode("_run").alias("_i", "_end"))
    return exploded.select(*keys, "first_seq", F.col("_end")["s"].alias("last_seq"),
                           "first_ts", "second_ts", F.col("_end")["t"].alias("last_ts"),
                           (F.col("_i") + 2).cast("int").alias("fail_count"))
