"""Mix the sources of a corpus to target weights, block by block.

The words of each source are laid end to end and cut into blocks of fixed
length.  The mix consists of slots, dealt to output shards.  Every shard draws
how many of its slots each source gets from a multinomial distribution over
what is left of the targets, so each shard resembles the mix, and together the
shards meet the targets.  The slots of a source are numbered through, and a
pseudorandom permutation of its block numbers says which block a slot holds.
A second round of a source uses another permutation.  So no block is taken
twice before all others have been taken once.  Slots and blocks then meet by number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.components import few_rows, stored
from tidemark.session import ship_package

WORD = r"[^ \t-\r]+"
#: Documents whose places in a source one task works out.
PART_ROWS = 5_000


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size.

    What a full source can't take goes to the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def shard_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows), all ``slots`` in total."""
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        size = left.sum() // (shards - shard)
        while (missing := size - counts[shard].sum()) > 0:
            free = left - counts[shard]
            counts[shard] += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        left -= counts[shard]
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of range(size), chosen by ``key``, puts each index.

    A Feistel cipher permutes the next power of four; values beyond ``size``
    are encrypted again until they fall inside.
    """
    half = np.ones(len(size), np.uint64)
    while (small := half * half < size.astype(np.uint64)).any():
        half[small] *= np.uint64(2)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        base, own = half[todo], key[todo].astype(np.uint64)
        left, right = out[todo] // base, out[todo] % base
        for turn in range(4):
            h = (right + own + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, (left + (h >> np.uint64(32))) % base
        out[todo] = left * base + right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.arrow_udf(LongType())
def _block_of(slot: pa.Array, blocks: pa.Array, key: pa.Array) -> pa.Array:
    slot, blocks, key = (x.to_numpy(zero_copy_only=False) for x in (slot, blocks, key))
    return pa.array(permuted(slot % blocks, blocks, key + slot // blocks * 7919), pa.int64())


def _places(sized: DataFrame, rows: int) -> DataFrame:
    """Each row's first word among all words of its source, without sorting a source whole."""
    parted = sized.where("size > 0").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "tag"), F.lit(1 + rows // PART_ROWS)))
    # Only exact repeats of a row are told apart by its number, which depends on the files.
    before = Window.partitionBy("key", "part").orderBy("doc_id", "tag", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parted.groupBy("key", "part").agg(F.sum("size").alias("words")).withColumn(
        "base", F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (parted.withColumn("inner", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(parts.drop("words"), ["key", "part"])
            .select("row", "doc_id", "key", "size", (F.col("base") + F.col("inner")).alias("first")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
                most: float = 2.0, block_words: int = 256, shards: int = 64,
                seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Mix all documents so that their sources follow ``weights``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Sources in order of their names (null last) get the weights in
    turn.  The mix holds ``volume`` times the words of the corpus, but no
    source, and no document, more than ``most`` (a whole number) times.  Repeated rows and rows
    without a ``doc_id`` are mixed each for itself; texts without words aren't
    in the mix.  The same rows give the same mix, however they are
    spread over files and tasks.

    Returns two tables.  Documents: ``row`` (a number for each row of
    ``docs``), ``doc_id``, ``size`` (words), ``source_size`` and ``target``.  Pieces: ``shard``, ``slot``
    (its place in the source's part of the mix), ``row``, ``doc_id``, ``start``
    (first word) and ``words``; every block in the mix is the pieces of one slot.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"),
        F.xxhash64("text").alias("tag"), F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    # One row per source: a mixture names its sources, so they are few.
    sources = sized.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.key == "", r.key.encode()))
    sizes = [r["size"] for r in sources]
    shares = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets = share_out(sizes, shares, volume * sum(sizes), most)
    blocks = [-(-n // block_words) for n in sizes]
    slots = [min(round(t / n * b), int(most) * b) if n else 0 for t, n, b in zip(targets, sizes, blocks)]
    counts = shard_counts(slots, shards, seed)
    begins = np.cumsum(counts, axis=0) - counts
    plan = few_rows(
        spark, [(k, r.key, int(begins[k, s]), int(counts[k, s]), blocks[s], seed + 104729 * s)
         for s, r in enumerate(sources) for k in range(shards) if counts[k, s]],
        "shard int, key string, begin long, n long, blocks long, seed long").repartition(shards)
    dealt = plan.select("shard", "key", "blocks", "seed", F.explode(
        F.expr("sequence(begin, begin + n - 1)")).alias("slot")).select(
        "shard", "key", "slot", _block_of("slot", "blocks", "seed").alias("block"))
    placed = _places(sized, sum(r.n for r in sources)).withColumn("block", F.explode(F.expr(
        f"sequence(first div {block_words}, (first + size - 1) div {block_words})")))
    start = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("first"), F.col("size"))
    pieces = placed.select("key", "block", "row", "doc_id", start.alias("start"), (end - start).alias("words"))
    of_source = few_rows(
        spark, [(r.key, r["size"], t) for r, t in zip(sources, targets)], "key string, source_size long, target double")
    return (sized.join(F.broadcast(of_source), "key").select("row", "doc_id", "size", "source_size", "target"),
            dealt.join(pieces, ["key", "block"]).select("shard", "slot", "row", "doc_id", "start", "words"))


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").fillna(0, ["taken"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word = re.compile(WORD)
    for batch in batches:
        out = []
        for i, (text, pieces) in enumerate(zip(batch["text"], batch.column(batch.num_columns - 1))):
            text = text.as_py() or ""
            spans = [m.span() for m in word.finditer(text)]
            times = np.zeros(len(spans) + 2, np.int64)
            for piece in pieces.as_py():
                times[piece["start"] + 1] += 1
                times[piece["start"] + piece["words"] + 1] -= 1
            times = np.cumsum(times)
            for copy in range(1, times.max(initial=0) + 1):
                edges = np.flatnonzero(np.diff((times >= copy).astype(np.int8))).tolist()
                for a, b in zip(edges[::2], edges[1::2]):
                    out.append((i, text[spans[a][0]: spans[b - 1][1]]))
        rows = batch.drop_columns(["text", batch.schema.names[-1]]).take(pa.array([i for i, _ in out], pa.int64()))
        yield rows.append_column("text", pa.array([t for _, t in out], pa.string()))


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The texts of a mix: ``docs`` with one row for each run of words that it takes.

    A document whose blocks are all taken stays whole; one taken twice comes
    twice.  ``docs`` must have unique ids ``doc_id``.  Returns its columns.
    """
    kinds = dict(docs.dtypes)
    taken = max(docs.columns, key=len) + "_taken"  # no column of docs has this name
    own = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias(taken))
    rest = [c for c in docs.columns if c != "text"]
    return docs.join(own, "doc_id").select(*rest, F.col("text"), taken).mapInArrow(
        _cut, ", ".join(f"`{c}` {kinds[c]}" for c in rest) + ", text string").select(docs.columns)
