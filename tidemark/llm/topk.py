"""Exact top-k search by aggregating sorted lists without random access.

Each component of the vectors is a list of candidates in order of value.  A
query reads every list from the end that raises its score, to the same depth.
What was read gives each candidate a lower and an upper bound: a value not yet
read lies between the far end of its list and the last value read.  Reading
stops when few candidates have an upper bound that reaches the k-th best lower
bound; only these get their full scores.

Queries and candidates meet in blocks.  The bounds of a whole block of queries
are matrix products, in numbers small enough to be exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

CANDIDATES = 16_384
QUERIES = 4096
#: Queries whose bounds are held at once, and the share of candidates that may
#: be left when reading stops.
STEP = 256
FEW = 0.02

FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are zero."""
    out = np.zeros((len(vectors), width))
    values = vectors.combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def sorted_lists(vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """What queries know of the vectors at each depth of reading.

    For lists read from the top and from the bottom: the vectors with the
    highest and with the lowest values that unread components can have.
    """
    lists, known, unread = np.sort(vectors, axis=0), [], len(vectors) // 4
    while unread and len(vectors) > k:
        top, bottom = lists[unread], lists[-1 - unread]
        known.append((np.maximum(vectors, top), np.where(vectors >= top, vectors, lists[0]),
                      np.minimum(vectors, bottom), np.where(vectors <= bottom, vectors, lists[-1])))
        unread //= 2
        if len(known) == 4:
            break
    return known


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best other vectors of each query: query ids, vector ids, scores."""
    known = sorted_lists(vectors, k + 1)
    found = []
    for a in range(0, len(queries), STEP):
        part = queries[a: a + STEP]
        up, down = np.maximum(part, 0), np.minimum(part, 0)
        left = np.ones((len(part), len(vectors)), bool)
        for top_high, top_low, bottom_low, bottom_high in known:
            least = up @ top_low.T + down @ bottom_high.T
            # A query's own vector may hold one of the first places.
            bar = np.partition(least, -k - 1, axis=1)[:, -k - 1]
            left = up @ top_high.T + down @ bottom_low.T >= bar[:, None]
            if left.mean() <= FEW:
                break
        for i, query in enumerate(part):
            near = np.flatnonzero(left[i] & (ids != query_ids[a + i]))
            scores = (vectors[near] @ query).astype(np.int64)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query_ids[a + i]), ids[near][best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and candidates.num_rows:
            sides = (queries["vector"], candidates["vector"])
            width = max(max(np.diff(c.combine_chunks().offsets.to_numpy())) for c in sides)
            q, c = (_matrix(side, width) for side in sides)
            # Sums of products below 2 ** 24 are exact in single precision.
            if len(q) and np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * width < 1 << 24:
                q, c = q.astype(np.float32), c.astype(np.float32)
            columns = search_block(queries["vec_id"].to_numpy(), q, candidates["vec_id"].to_numpy(), c, k)
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                    names=["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables need ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; other columns are ignored.  Inner products must stay below 2 ** 53.
    Vectors (and queries) that are null or hold null or non-finite components,
    and rows without ``vec_id``, take no part.  A vector with the query's own
    ``vec_id`` isn't a candidate.  Missing last components count as zero.
    Repeated rows count once.  Ties go to the smaller ``vec_id``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = queries.sparkSession
    ship_package(spark)
    sound = ("vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL"
             " AND NOT isnan(x) AND abs(x) < double('infinity'))")
    sides = [df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast(
        "array<double>").alias("vector")).where(sound).dropDuplicates(["vec_id", "vector"]) for df in (queries, vectors)]
    blocks = [1 + side.count() // most for side, most in zip(sides, (QUERIES, CANDIDATES))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    q = sides[0].withColumn("q", own[0]).withColumn("c", every[1])
    c = sides[1].withColumn("c", own[1]).withColumn("q", every[0])
    found = q.groupBy("q", "c").cogroup(c.groupBy("q", "c")).applyInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
