"""Connected components of an undirected graph held in a table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of ``rows``; unlike plain tuples, it needs no Python workers to be read."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names), schema)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (long); direction and repeats don't
    matter.  Returns ``node`` and ``component`` for every node with a link.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node, then its smaller ones, to the smallest.  The number of links never grows, the smallest of a
    node's neighbours comes from partial aggregates, and the join that follows
    can be split, so a node with very many links needs no task of its own.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Every link has a > b; at the end, b is the component of a.
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = state(edges)
    while True:
        # Larger neighbours of a node move to the smallest of all its neighbours.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("other"))
                 .join(least, "a")
                 .select(F.col("other").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = stored(large, "links")
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = state(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        seen = now
