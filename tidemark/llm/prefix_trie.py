"""The trie of all conversation prefixes, with what sharing each prefix saves.

A node is a distinct sequence of first turns (role and text); the root is the
empty sequence.  Most prefixes belong to a single conversation, and those need
no shuffle:

1. Each conversation becomes a path of digests, one for each of its prefixes.
2. A count-min sketch of all digests is added up from the tasks.  It never
   counts too low, so an estimate of one proves that no other conversation has
   the prefix, nor any longer one.  This tail of the path is put out where it is.
3. Only prefixes that may be shared are grouped, exactly, by digest.  Should the
   sketch be too full for its size, more of them are, and the result is the same.

The smallest conversation of a node stands for it.  A conversation stands for
its longest prefixes only, from some length on; so what a subtree holds adds up
from single conversations, without walking the trie level by level.

Null roles and texts are empty.  Turns come in order of ``turn``, null first;
turns with equal numbers are ordered by their content, and repeated rows are
turns of their own.  Rows without a ``conv_id`` are left out, other columns
ignored.  The digests of one conversation (16 bytes a turn) lie in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.session import default_parallelism, ship_package

#: Rows of the sketch, and the largest number of cells in one: 64 MB in a task
#: while it counts, 8 MB when it is sent out.
ROWS = 4
MAX_CELLS = 1 << 24
#: Cells that travel together, and ids.
SLICE = 1 << 12
TOGETHER = 1000

ROOT = bytes(16)
NO_IDS = hashlib.sha256(b"").hexdigest()
_PATHS = "conv_id long, nodes array<binary>, sizes array<long>"
_SCREENED = "conv_id long, n_nodes int, nodes array<binary>, sizes array<long>"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation its prefixes' digests, and the bytes of text up to their ends."""
    for batch in batches:
        nodes, sizes = [], []
        for turns in batch["turns"].to_pylist():
            path, ends = [ROOT], [0]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                ends.append(ends[-1] + turn["size"])
            nodes.append(path)
            sizes.append(ends)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(nodes, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            names=["conv_id", "nodes", "sizes"])


def cells(digests: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in every row of the sketch; rows follow one another."""
    parts = np.frombuffer(b"".join(digests.to_pylist()), np.uint32).reshape(-1, ROWS)
    return (parts & np.uint32(width - 1)) + np.arange(ROWS, dtype=np.int64) * width


def _count(width: int):
    """Counts of a task, up to two: more makes no difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            found, times = np.unique(cells(batch["nodes"].flatten(), width), return_counts=True)
            counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        slices = counts.reshape(-1, min(SLICE, width))
        used = np.flatnonzero(slices.any(axis=1))
        for a in range(0, len(used), 1000):
            part = used[a: a + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), pa.array([slices[i].tobytes() for i in part], pa.binary())],
                names=["slice", "counts"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """One bit for each cell of a slice: set if it was counted more than once."""
    total = np.uint8(0)
    for counts in table["counts"]:
        total = np.minimum(total + np.frombuffer(counts.as_buffer(), np.uint8), 2)
    return pa.table({"slice": table["slice"][:1], "shared": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})


def sketch_width(n_prefixes: int, most: int = MAX_CELLS) -> int:
    return min(most, max(SLICE, 1 << (2 * n_prefixes).bit_length()))


def count_min(paths: DataFrame, width: int) -> np.ndarray:
    """For each cell of the sketch whether more than one prefix fell into it, as packed bits."""
    found = (paths.mapInArrow(_count(width), "slice long, counts binary")
             .groupBy("slice").applyInArrow(_add_up, "slice long, shared binary"))
    size = min(SLICE, width)
    bits = np.zeros((ROWS * width // size, size // 8), np.uint8)
    for row in found.collect():
        bits[row.slice] = np.frombuffer(row.shared, np.uint8)
    return bits.ravel()


def _screen(sketch: Broadcast, width: int):
    """Cut each path where the sketch proves that nobody shares it any further; the root always stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            nodes = batch["nodes"]
            offsets = nodes.offsets.to_numpy()
            first, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
            where = cells(nodes.flatten(), width)
            proven = ~((bits[where >> 3] >> (7 - (where & 7)) & 1).all(axis=1))
            proven[first] = False
            place = np.where(proven, np.arange(len(proven)), len(proven))
            kept = np.minimum(np.minimum.reduceat(place, first) - first, sizes) if len(first) else sizes
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(sizes, pa.int32()),
                 pa.array([path[:k] for path, k in zip(nodes.to_pylist(), kept)], pa.list_(pa.binary())),
                 batch["sizes"]], names=["conv_id", "n_nodes", "nodes", "sizes"])
    return run


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node that follow each other, joined into longer texts."""
    for batch in batches:
        nodes, ids, out = batch["node"].to_pylist(), batch["conv_id"].to_pylist(), []
        start = 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or nodes[i] != nodes[start] or i - start == TOGETHER:
                out.append((nodes[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*out) if out else ([], [], []), (pa.binary(), pa.int64(), pa.string()))],
            names=["node", "first_id", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all ids of each node, whose texts come in order."""
    def result(node, digest):
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    last, digest = None, None
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == last:
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                yield result(last, digest)
            last, digest = node, hashlib.sha256(ids.encode())
    if last is not None:
        yield result(last, digest)


def _ends(screened: DataFrame) -> DataFrame:
    """For each node that may be shared, a digest of the conversations that end there."""
    parts = default_parallelism(screened.sparkSession)
    ends = screened.where("size(nodes) = n_nodes").select(F.element_at("nodes", -1).alias("node"), "conv_id")
    return (ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_join_ids, "node binary, first_id long, ids string")
            .repartition(parts, "node").sortWithinPartitions("node", "first_id")
            .mapInArrow(_digest_ids, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_cells: int = MAX_CELLS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations
    without turns are known from ``conversations`` (``conv_id``) only; they end
    at the root.  ``max_cells``, a power of two from 8, bounds a row of the sketch.

    Returns ``conv_id`` (the smallest conversation with the prefix), ``depth``
    (its turns), ``parent_conv_id`` (the same for the prefix without its last
    turn), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_bytes`` (text that need not be repeated if
    every node of the subtree is kept once) and ``ends_sha256`` (a digest of the
    conversations that end here: their ids in order, joined by commas).
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), digest.alias("digest"),
        F.octet_length(text).cast("long").alias("size")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    paths = stored(whole.mapInArrow(_paths, _PATHS), "conversation-paths")

    width = sketch_width(paths.agg(F.sum(F.size("nodes"))).first()[0] or 0, max_cells)
    sketch = spark.sparkContext.broadcast(count_min(paths, width))
    screened = stored(paths.mapInArrow(_screen(sketch, width), _SCREENED), "screened-paths")
    sketch.destroy()

    # Prefixes that may be shared, exactly.
    places = screened.select("conv_id", "n_nodes", F.posexplode("nodes").alias("depth", "node"),
                             F.col("nodes").alias("path"))
    nodes = stored(places.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min(F.get("path", F.col("depth") - 1)).alias("parent"),
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.sum((F.col("depth") == F.col("n_nodes") - 1).cast("long")).alias("n_ends")), "shared-prefixes")

    # From which depth on a conversation stands for its prefixes, and whether it has a leaf of its own.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.expr("n_convs = n_ends")).alias("ends"))
    own = stored(screened.join(own, "conv_id", "left").select(
        "conv_id", "n_nodes", "nodes", "sizes", F.coalesce("top", F.size("nodes")).alias("top"),
        (F.coalesce("ends", F.lit(False)) | (F.size("nodes") < F.col("n_nodes"))).cast("long").alias("leaf")),
        "conversation-tops")

    # Up to there its texts repeat those of smaller conversations.
    repeated = F.greatest(F.lit(0), F.coalesce(F.get("sizes", F.col("top") - 1), F.lit(0))
                          - F.coalesce(F.get("sizes", F.col("depth") - 1), F.lit(0)))
    below = own.select("sizes", "top", "leaf", (F.size("nodes") < F.col("n_nodes")).alias("tail"),
                       F.size("nodes").alias("kept"), F.posexplode("nodes").alias("depth", "node")).select(
        "node", F.col("leaf").alias("leaves"), repeated.alias("saved"),
        (F.col("tail") & (F.col("depth") == F.col("kept") - 1)).cast("long").alias("children"))
    below = below.unionByName(nodes.where("depth > 0").selectExpr(
        "parent AS node", "0L AS leaves", "0L AS saved", "1L AS children")).groupBy("node").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    # Only the first prefix that a conversation stands for has a parent in another one.
    tops = own.where("top > 0 AND top < n_nodes").select("conv_id", F.get("nodes", F.col("top") - 1).alias("node"))
    parents = tops.join(nodes.select("node", F.col("conv_id").alias("parent_conv_id")), "node").drop("node")

    parent = F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id"))
    tails = own.where("size(nodes) < n_nodes").join(parents, "conv_id", "left").select(
        "conv_id", "parent_conv_id", "top", "n_nodes",
        F.explode(F.sequence(F.size("nodes"), F.col("n_nodes") - 1)).alias("depth"))
    last = F.col("depth") == F.col("n_nodes") - 1
    tails = tails.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), (~last).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS).alias("ends_sha256"))
    shared = (nodes.join(own.select("conv_id", "top").join(parents, "conv_id", "left"), "conv_id")
              .join(below, "node").join(_ends(screened), "node", "left"))
    return tails.unionByName(shared.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
