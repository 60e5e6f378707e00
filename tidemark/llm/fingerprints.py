"""Document fingerprints from closed syncmers.

A run of ``SIZE`` words is an anchor if its smallest word hash lies at one of
its ends.  Whether a run is an anchor depends on its own words only, so texts
that share a passage share the anchors inside it, wherever they stand and
whatever surrounds them.  About half of all runs are anchors, and two
neighbouring anchors are never far apart.

The fingerprint holds the smallest anchor hashes.  The share of common values
among the smallest of two fingerprints together estimates the share of anchors
that two texts have in common.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.matches import let
from tidemark.llm.packed import keyed_texts

SIZE = 4
#: Anchor hashes in a fingerprint, and text in one range of documents.
KEPT = 64
RANGE_BYTES = 16 << 20

WORD = r"[^ \t-\r]+"


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def anchors(hashes: Column) -> Column:
    """Anchors of a text, given its word hashes: structs (position, hash).

    A text of some words in which no run is an anchor, or that is shorter than
    one, has a single anchor made of all its words.
    """
    run = lambda i: [F.get(hashes, i + k) for k in range(SIZE)]
    below = lambda x, inner: reduce(and_, (x <= y for y in inner))
    chosen = F.filter(F.sequence(F.lit(0), F.size(hashes) - SIZE), lambda i: (
        below(run(i)[0], run(i)[1:-1]) | below(run(i)[-1], run(i)[1:-1])))
    found = F.transform(chosen, lambda i: F.struct(i.alias("position"), F.xxhash64(*run(i)).alias("hash")))
    short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
    none = F.filter(short, lambda a: F.lit(False))
    return let(F.when(F.size(hashes) >= SIZE, found).otherwise(none), lambda own: F.when(
        (F.size(own) > 0) | (F.size(hashes) == 0), own).otherwise(short))


def sketch(found: Column) -> Column:
    """The smallest anchor hashes, as 32-bit numbers in order."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(
        found, lambda a: a.hash.bitwiseAND(F.lit(0xFFFFFFFF))))), 1, KEPT)


def as_text(values: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each anchor hash."""
    return F.array_join(F.transform(values, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from 0 to 1; two empty fingerprints are alike."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    both = F.array_intersect(F.array_intersect(least, a), b)
    return F.when(F.size(least) == 0, 1.0).otherwise(F.size(both) / F.size(least))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag``, ``text``, ``anchors`` and ``sketch`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows
    without a ``doc_id`` are left out, repeated rows are kept, and a null text
    is empty.  Texts without words have no anchors.
    """
    return (keyed_texts(docs).withColumn("hashes", word_hashes(F.col("text")))
            .withColumn("anchors", anchors(F.col("hashes")))
            .withColumn("sketch", sketch(F.col("anchors"))).drop("hashes"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with the named columns of the next document, as ``next_<name>``.

    Documents are ordered by ``doc_id`` and then ``tag``; the first follows the
    last.  The order is cut into ranges that begin at known documents.  A copy
    of the first document of each range ends the one before it.
    """
    sizes = docs.agg(F.sum(F.octet_length("text")).alias("size"), F.min("doc_id").alias("first")).first()
    if sizes["first"] is None:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    ranges = 1 + int(sizes["size"] or 0) // RANGE_BYTES
    cuts = docs.agg(F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.0], max(10_000, 20 * ranges))).first()[0]
    starts = sorted({sizes["first"], *cuts})
    # Two steps find a document's range among many: first a group of ranges, then one in it.
    step = 1 + int(len(starts) ** 0.5)
    at_most = lambda values: F.size(F.filter(values, lambda s: s <= F.col("doc_id")))
    every = F.lit(starts)
    group = at_most(F.lit(starts[::step])) - 1
    place = group * step + at_most(F.slice(every, group * step + 1, step)) - 1
    placed = docs.withColumn("range", place)
    heads = docs.sparkSession.createDataFrame(
        [(s, (i - 1) % len(starts)) for i, s in enumerate(starts)], "doc_id long, range int")
    first = Window.partitionBy("doc_id").orderBy("tag")
    # The filter reaches the scan, before anything is worked out for other documents.
    heads = (docs.where(F.col("doc_id").isin(starts)).join(F.broadcast(heads), "doc_id").withColumn("place", F.row_number().over(first))
             .where("place = 1").drop("place").select(*docs.columns, "range"))
    both = placed.withColumn("is_head", F.lit(False)).unionByName(heads.withColumn("is_head", F.lit(True)))
    order = Window.partitionBy("range").orderBy("is_head", "doc_id", "tag")
    return (both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("NOT is_head").drop("is_head", "range"))
