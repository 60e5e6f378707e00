"""Hard negatives for training pairs, found with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it.
For each of them the negatives are the highest scores among rows of other
labels that lie in a window below the positive's score: close enough to be
hard, not so close that they may be wrongly labelled.  Scores are inner
products of whole numbers, so they are exact.

Both searches run the same way.  Each component of the vectors is a list of
candidates in order of value.  An anchor reads every list from the end that
raises its score, as its sign says.  Candidates met on the way are looked up and
scored in full.  What was read last bounds the score of all that is still unmet,
and reading stops once that threshold lies strictly below the last wanted
score of each window, or below the window itself.

Anchors and candidates meet in blocks of bounded size; the best of each block
are then ranked together.

Vectors that are null or hold null or non-finite components, and rows without
``vec_id`` or ``label``, take no part.  Repeated rows count once; missing last
components count as zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.session import ship_package

ANCHORS = 16_384
CANDIDATES = 16_384
#: The first depth of reading is this share of a list; each further one is twice as deep.
FIRST = 1 / 64

_FOUND = "anchor_id long, window int, vec_id long, score long"


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(
        zero_copy_only=False)
    return out


class SortedLists:
    """Candidates in order of each component, for reading from both ends."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        depth, self.depths = max(1, int(len(ids) * FIRST)), []
        while depth < len(ids):
            self.depths.append(depth)
            depth *= 2
        self.depths.append(len(ids))

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` best allowed candidates with a score from ``low`` to ``high``, for each window: places, scores."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        if not len(up) + len(down):
            up = np.arange(1)
        met = ~allowed
        places, scores = np.zeros(0, np.int64), np.zeros(0)
        best, done = [places[:0]] * len(low), 0
        for depth in self.depths:
            # Sorted access, then a look at every candidate not met before.
            new = np.zeros(len(met), bool)
            new[self.order[len(met) - depth: len(met) - done, up]] = True
            new[self.order[done: depth, down]] = True
            new = np.flatnonzero(new & ~met)
            met[new], done = True, depth
            places, scores = np.append(places, new), np.append(scores, self.vectors[new] @ anchor)
            threshold = self.values[-depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            enough = True
            for w in range(len(low)):
                inside = np.flatnonzero((scores >= low[w]) & (scores <= high[w]))
                best[w] = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
                last = scores[best[w][-1]] if len(best[w]) == k else -np.inf
                enough &= threshold < max(last, low[w])
            if enough:
                break
        return [(places[b], scores[b]) for b in best]


def _search(k: int, same_label: bool):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(4)]
        if anchors.num_rows and candidates.num_rows:
            sides = [t["vector"].combine_chunks() for t in (anchors, candidates)]
            width = max(int(np.diff(s.offsets.to_numpy()).max()) for s in sides)
            queries, vectors = (matrix(side, width) for side in sides)
            lists = SortedLists(candidates["vec_id"].to_numpy(), vectors)
            labels = candidates["label"].to_numpy()
            for i, (anchor, label, windows) in enumerate(zip(
                    anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist())):
                allowed = ((labels == label) == same_label) & (lists.ids != anchor)
                if not allowed.any():
                    continue
                found = lists.search(queries[i], allowed, np.array([w["low"] for w in windows]),
                                     np.array([w["high"] for w in windows]), k)
                for window, (places, scores) in zip(windows, found):
                    for column, values in zip(out, (np.full(len(places), anchor), np.full(len(places), window["id"]),
                                                    lists.ids[places], scores.astype(np.int64))):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(
            out, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor_id", "window", "vec_id", "score"])
    return run


def _best(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best of each window of each anchor: _FOUND and ``rank``."""
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    sides = (anchors.withColumn("a", own[0]).withColumn("c", every[1]),
             vectors.withColumn("c", own[1]).withColumn("a", every[0]))
    found = sides[0].groupBy("a", "c").cogroup(sides[1].groupBy("a", "c")).applyInArrow(_search(k, same_label), _FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """The best ``negatives`` for each of the best ``positives`` of each anchor.

    Both tables need ``vec_id``, ``label`` and ``vector``, an array of whole numbers as
    doubles, whose inner products must stay below 2 ** 53; other columns are
    ignored.  A negative scores from ``lowest`` to ``highest`` per cent of the
    positive.  Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    ship_package(vectors.sparkSession)
    sound = ("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL"
             " AND NOT isnan(x) AND abs(x) < double('infinity'))")
    anchors, vectors = (df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<double>").alias("vector")).where(sound).distinct() for df in (anchors, vectors))
    blocks = (1 + anchors.count() // ANCHORS, 1 + vectors.count() // CANDIDATES)
    window = "array<struct<id: int, low: double, high: double>>"
    whole = F.array(F.struct(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))).cast(window)
    near = stored(_best(anchors.withColumn("windows", whole), vectors, blocks, positives, True).select(
        "anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    # The bounds are whole numbers too: the next ones inside the window.
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("window").alias("id"), F.ceil(F.expr(f"positive_score * {lowest} / 100D")).cast("double").alias("low"),
        F.floor(F.expr(f"positive_score * {highest} / 100D")).cast("double").alias("high"))).cast(window).alias("windows"))
    found = _best(anchors.join(windows, "vec_id"), vectors, blocks, negatives, False)
    return found.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score").join(
        near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
