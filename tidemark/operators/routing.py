"""Projection, routing, redistribution, merging and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, routes: list[tuple[str, Column]], main: str = "main",
          name: str = "route") -> DataFrame:
    """One row per (row, route): every row goes to ``main`` and also to each
    named route whose condition holds (a null condition does not hold)."""
    tags = [F.lit(main)] + [F.when(F.coalesce(cond, F.lit(False)), F.lit(tag))
                            for tag, cond in routes]
    return df.withColumn(name, F.explode(F.array_compact(F.array(*tags))))


def partition_by_key(df: DataFrame, keys: list[str], num_partitions: int | None = None
                     ) -> DataFrame:
    """Hash-partition rows so that equal keys share a partition."""
    if num_partitions:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def rebalance(df: DataFrame, num_partitions: int | None = None, seed: int = 17,
              by: str = "seq", mode: str = "hash") -> DataFrame:
    """Spread rows evenly over partitions whatever the key skew.

    ``mode="hash"`` places rows by a seeded 64-bit hash of a unique column:
    random across keys yet deterministic, so a recomputed task places its rows
    the same way when executors are lost.  ``mode="round_robin"`` deals rows
    out in turn (Spark sorts before dealing, which keeps retries
    deterministic too).
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    if mode == "round_robin":
        return df.repartition(n)
    return df.repartition(n, F.xxhash64(F.col(by), F.lit(seed)))


def union_all(frames: dict[str, DataFrame], source: str = "source") -> DataFrame:
    """Merge same-typed frames by column name, tagging each row with its
    source and keeping every duplicate."""
    tagged = [df.withColumn(source, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def co_map(left: DataFrame, left_map: Column, right: DataFrame, right_map: Column,
           left_tag: str, right_tag: str, name: str = "text") -> DataFrame:
    """Merge two differently typed inputs, each mapped by its own expression."""
    a = left.select(F.lit(left_tag).alias("source"), "seq", left_map.alias(name))
    b = right.select(F.lit(right_tag).alias("source"), "seq", right_map.alias(name))
    return a.unionByName(b)
