"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has 64 bits; each is the majority of that bit over
the hashes of the document's shingles.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form groups.

Every link is found.  Each bit position gets a non-zero code of
``max_bits + 1`` bits, and each non-zero code ``v`` makes a table that keeps
the positions whose code has an odd overlap with ``v``.  The codes of two or
fewer differing positions can't span the space of codes, so some ``v`` has an
even overlap with all of them: the two fingerprints are equal in that table.

Fingerprints that meet in a table are not compared in pairs.  Each names the
values that one flipped bit (outside the table's positions) turns it into;
two of them are within two bits of each other exactly if they name a common
value.  A value is named by at most 65 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.session import ship_package

#: Shingles whose bits are counted in one go.
STEP = 1 << 18


def shingle_hashes(text: bytes, size: int, seed: int = 42) -> list[int]:
    """XXH64 of each run of ``size`` words (of all words, if there are fewer)."""
    words = text.lower().split()
    if not words:
        return []
    if len(words) > size:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    else:
        shingles = [b" ".join(words)]
    return [xxhash.xxh64_intdigest(s, seed) for s in shingles]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint for each group of successive hashes; an empty group has 0."""
    ends = np.cumsum(sizes)
    counts = np.zeros((len(sizes), 64), np.int64)
    for a in range(0, len(hashes), STEP):
        part = hashes[a: a + STEP]
        first, last = np.searchsorted(ends, [a, a + len(part) - 1], "right")
        full = np.arange(first, last + 1)[sizes[first: last + 1] > 0]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts[full] += np.add.reduceat(
            bits, np.maximum(ends[full] - sizes[full] - a, 0), axis=0, dtype=np.int32)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, hashes, sizes = [], [], []
            for text in batch["text"].cast(pa.binary()):
                own = shingle_hashes(text.as_py() or b"", size)
                hashes.append(np.array(own, np.uint64))
                sizes.append(len(own))
                if sum(sizes) >= STEP:
                    out.append(majority_bits(np.concatenate(hashes), np.array(sizes)))
                    hashes, sizes = [], []
            if sizes:
                out.append(majority_bits(np.concatenate(hashes), np.array(sizes)))
            bits = np.concatenate(out) if out else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(bits.view(np.int64), pa.int64())],
                names=["doc_id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (as a signed long) of every document."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(_fingerprint_texts(shingle), "doc_id long, fingerprint long"))


def covering_masks(max_bits: int) -> list[int]:
    """Positions kept by each table, as signed 64-bit masks."""
    codes = (2 << max_bits) - 1
    masks = [sum(1 << i for i in range(64) if ((i % codes + 1) & v).bit_count() % 2)
             for v in range(1, codes + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values ``fingerprint``.  Not every close pair is
    returned, but each is connected through links between close fingerprints.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    masks = F.array(*(F.lit(m).cast("long") for m in covering_masks(max_bits)))
    placed = prints.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "kept", F.col("fingerprint").bitwiseAND(F.col("mask")))
    met = (placed.groupBy("mask", "kept").agg(F.count("*").alias("n"))
           .where("n > 1").select("mask", "kept"))
    flips = F.expr("transform(filter(sequence(0, 63), i -> (mask & shiftleft(1L, i)) = 0),"
                   " i -> fingerprint ^ shiftleft(1L, i))")
    named = (placed.join(met, ["mask", "kept"])
             .select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("value")))
    groups = (named.groupBy("value").agg(F.collect_set("fingerprint").alias("near"))
              .where(F.size("near") > 1))
    if max_bits == 1:
        groups = groups.where(F.array_contains("near", F.col("value")))
        centre = F.col("value")
    else:
        centre = F.array_min("near")
    return (groups.select(F.explode("near").alias("a"), centre.alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows
    without a ``doc_id`` are left out.  Words are split at ASCII white space
    after lower-casing A-Z.  A text without words (or null) has fingerprint 0
    and is linked like any other.  Repeated rows are kept and fall into one group.
    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that can be reached over links.
    """
    found = stored(fingerprints(docs.where("doc_id IS NOT NULL"), shingle), "fingerprints")
    owners = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("owner")), "fingerprint-owners")
    links = stored(close_pairs(owners.select("fingerprint"), max_bits), "fingerprint-links")
    # A fingerprint stands for its smallest document.  One doc_id can own two
    # fingerprints if rows repeat it; they then belong to one group.
    named = (links.join(owners.withColumnRenamed("fingerprint", "a"), "a")
             .select("b", F.col("owner").alias("left"))
             .join(owners.withColumnRenamed("fingerprint", "b"), "b")
             .select(F.col("left").alias("a"), F.col("owner").alias("b")))
    groups = connected_components(named)
    whole = (owners.join(groups, F.col("owner") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "owner").alias("component_id")))
    return found.join(whole, "fingerprint").select("doc_id", "fingerprint", "component_id")
