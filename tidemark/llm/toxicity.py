"""Toxicity by the nearest labelled examples, under TF-IDF cosine.

A document is compared with labelled examples, and the most similar ones vote,
weighted by similarity.  The examples found are the evidence for the score.

* **Examples** are a sample of at most ``max_examples`` labelled documents.
* **Terms** are all words and word beginnings (which stand for a word's inflected
  forms) of the examples.  They are known by 64-bit hashes, which are computed and
  looked up for many texts at once.
* **Weights** are TF-IDF, with document frequencies counted over the whole corpus,
  times the root of a likelihood-ratio statistic: how clearly a term's frequency
  among the examples differs between the labels.  So the cosine measures what
  texts have in common about toxicity more than their subject and length.  The
  statistic of a term that no example has is zero.
* **Votes** grow steeply towards a similarity of 1, so a copy of an example
  outweighs texts that merely resemble it.
* **Search** is exact.  Rare terms are looked up in an inverted index.  For frequent
  ones the examples lie in blocks, and the index knows each term's largest weight
  in each block.  These give an upper bound for the similarity to any example of
  a block; blocks that can't hold one of the nearest examples are left out.
  The bounds and the first look are in single precision, with room for its error;
  what may be among the nearest is computed anew in double precision.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import few_rows
from tidemark.llm.packed import Polynomial
from tidemark.session import ship_package

#: Lengths of the word beginnings that count as terms.
BEGINNINGS = (4, 5)
#: Texts searched in one go, and terms whose document frequencies make one row.
TEXTS = 128
PART = 4096
#: A term is frequent if more than one in so many examples has it.  Each frequent
#: term takes 12 bytes for every example in every worker.
FREQUENT = 8
#: Examples in a block, and characters whose terms are found in one go.
BLOCK = 32
PORTION = 1 << 17
#: More than single precision can be off in a similarity.
ERROR = 2e-4

_WORD = re.compile(r"[^\W\d_]+")
_GAP = re.compile(r"[\W\d_]")
_EVIDENCE = "array<struct<doc_id: long, similarity: double, label: int>>"


@cache
def _letters() -> np.ndarray:
    """Which code points are part of words."""
    letters = np.zeros(sys.maxunicode + 1, bool)
    for word in _WORD.finditer("".join(map(chr, range(len(letters))))):
        letters[slice(*word.span())] = True
    return letters


def _portions(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-case texts with their numbers, some at a time; long ones are cut between words."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        text, start = (text or "").lower(), 0
        while start < len(text):
            gap = _GAP.search(text, start + PORTION)
            end = gap.start() if gap else len(text)
            numbers.append(number)
            parts.append(text[start:end])
            size, start = size + end - start, end
            if size >= PORTION:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def text_terms(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of texts as hashes, each as often as it occurs, with the number of its text."""
    for numbers, parts in _portions(texts):
        points = np.frombuffer("\n".join(["", *parts, ""]).encode("utf-32-le"), "<u4")
        edges = np.flatnonzero(np.diff(_letters()[points])) + 1
        start, end = edges[::2], edges[1::2]
        ends = np.cumsum([len(part) + 1 for part in parts])
        owner = np.array(numbers)[np.searchsorted(ends, start, side="right")]
        hashes = Polynomial(points.astype(np.uint64))
        owners, terms = [owner], [hashes.slices(start, end)]
        for size in BEGINNINGS:
            longer = end - start > size
            owners.append(owner[longer])
            # A beginning is another term than the word with the same letters.
            terms.append(hashes.slices(start[longer], start[longer] + size) ^ np.uint64(size))
        yield np.concatenate(owners), np.concatenate(terms)


def likelihood_ratio(with_clean: np.ndarray, with_toxic: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """The statistic G2 of terms that so many of the clean and toxic examples have."""
    share = (with_clean + with_toxic) / max(1, clean + toxic)
    total = np.zeros(len(share))
    for seen, expected in ((with_toxic, share * toxic), (with_clean, share * clean),
                           (toxic - with_toxic, (1 - share) * toxic), (clean - with_clean, (1 - share) * clean)):
        some = (seen > 0) & (expected > 0)
        total[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return total.clip(0)


class Vocabulary:
    """Numbers for terms, given by their sorted hashes, and how often texts have them."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        bits = self.size.bit_length() + 1
        self.shift = np.uint64(64 - bits)
        # The first term whose hash has the same highest bits, or larger ones.
        self.first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, or ``size`` if it has none."""
        at = self.first[hashes >> self.shift]
        later = np.flatnonzero(self.hashes[at] < hashes)
        while len(later):
            at[later] += 1
            later = later[self.hashes[at[later]] < hashes[later]]
        at[self.hashes[at] != hashes] = self.size
        return at

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has, then the terms of all texts and their counts."""
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for owner, hashes in text_terms(texts.to_pylist()):
            terms = self.numbers(hashes)
            known = terms < self.size
            for all_, own in zip((keys, counts), np.unique(owner[known] * self.size + terms[known], return_counts=True)):
                all_.append(own)
        # A long text comes in several portions.
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        owner, terms = np.divmod(keys, max(1, self.size))
        return np.bincount(owner, minlength=len(texts)), terms, np.bincount(place, np.concatenate(counts), len(keys))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each example, as hashes, and their counts."""
    none = np.zeros(0, np.uint64)
    for batch in _pieces(batches):
        found = [np.unique(np.concatenate([none, *(terms for _, terms in text_terms([text]))]), return_counts=True)
                 for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array([terms.view(np.int64) for terms, _ in found], pa.list_(pa.int64())),
             pa.array([counts for _, counts in found], pa.list_(pa.int32()))],
            names=["doc_id", "label", "terms", "counts"])


def _document_frequencies(vocabulary: Vocabulary):
    """In how many documents of a task each term occurs, and last the number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary.size + 1, np.int64)
        for batch in batches:
            for piece in _pieces([batch]):
                seen[:-1] += np.bincount(vocabulary.count(piece["text"])[1], minlength=vocabulary.size)
            seen[-1] += batch.num_rows
        parts = range(0, len(seen), PART)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p // PART for p in parts], pa.int32()),
             pa.array([seen[p: p + PART].tobytes() for p in parts], pa.binary())], names=["part", "seen"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["seen"])
    return pa.table({"part": table["part"][:1], "seen": pa.array([total.tobytes()], pa.binary())})


class NearestExamples:
    """Exact top-k cosine search with block maxima.

    ``sizes``, ``terms`` and ``counts`` describe the examples as ``Vocabulary.count``
    does; ``weight`` has a factor for each term.  Every worker holds the index, so
    it keeps small numbers, from which the examples' vectors follow.
    """

    def __init__(self, ids, labels, sizes, terms, counts, weight: np.ndarray):
        self.ids, self.labels, self.weight = np.asarray(ids, np.int64), np.asarray(labels, np.int32), weight
        owner, values = self.vectors(sizes, terms, counts)
        # Examples with the same heaviest term lie together, which keeps bounds tight.
        heaviest = np.zeros(len(self.ids), np.int64)
        order = np.argsort(values, kind="stable")
        heaviest[owner[order]] = terms[order]
        self.order = np.argsort(heaviest, kind="stable")
        place = np.empty(len(self.ids), np.int64)
        place[self.order] = np.arange(len(self.ids))
        owner = place[owner]
        order = np.lexsort((owner, terms))
        self.owner = owner[order].astype(np.min_scalar_type(len(self.ids)))
        # Counts are few different numbers, known by their places among them.
        different, counts = np.unique(counts, return_inverse=True)
        self.factors = 1 + np.log(different)
        self.counts = counts[order].astype(np.min_scalar_type(len(different)))
        self.norms = self.lengths(sizes, terms, 1 + np.log(different)[counts])[self.order]
        self.starts = np.append(0, np.cumsum(np.bincount(terms, minlength=len(weight))))
        self.frequent = np.flatnonzero(np.diff(self.starts) > len(self.ids) / FREQUENT)
        self.blocks = None

    def vectors(self, sizes, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """For each term of each text the text's index, and the weight in a vector of length 1."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        factors = 1 + np.log(counts)
        return owner, factors * self.weight[terms] / self.lengths(sizes, terms, factors)[owner]

    def lengths(self, sizes, terms, factors) -> np.ndarray:
        """The length of each text's vector, or 1 if it is zero."""
        values = factors * self.weight[terms]
        norm = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), values * values, len(sizes)))
        return np.where(norm > 0, norm, 1)

    def _build(self) -> None:
        """The frequent terms' weights by block; built where they are used, as they are larger than the index."""
        self.row = np.full(len(self.weight), -1)
        self.row[self.frequent] = np.arange(len(self.frequent))
        blocks = -(-len(self.ids) // BLOCK)
        self.exact = np.zeros((blocks * BLOCK, len(self.frequent)))
        for row, term in enumerate(self.frequent):
            own = slice(self.starts[term], self.starts[term + 1])
            owner = self.owner[own]
            self.exact[owner, row] = self.factors[self.counts[own]] * self.weight[term] / self.norms[owner]
        self.blocks = np.ascontiguousarray(
            self.exact.reshape(blocks, BLOCK, len(self.frequent)).transpose(0, 2, 1), np.float32)
        self.most = np.ascontiguousarray(self.blocks.max(axis=2).T)

    def search(self, sizes, terms, counts, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, similarities and positions of the k nearest examples."""
        if self.blocks is None:
            self._build()
        if not len(self.ids):
            yield from ((np.zeros(0), np.zeros(0, np.int64)) for _ in sizes)
            return
        owner, values = self.vectors(sizes, terms, counts)
        row = self.row[terms]
        often = row >= 0
        query = np.zeros((len(sizes), len(self.frequent)))
        query[owner[often], row[often]] = values[often]
        terms, values = terms[~often], (values * self.weight[terms])[~often]
        ends = np.searchsorted(owner[~often], np.arange(len(sizes) + 1))
        found = np.zeros((len(sizes), len(self.blocks) * BLOCK))
        for near, a, b in zip(found, ends[:-1], ends[1:]):
            first = self.starts[terms[a:b]]
            n = self.starts[terms[a:b] + 1] - first
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            near += np.bincount(self.owner[at], self.factors[self.counts[at]] * np.repeat(values[a:b], n), len(near))
        found[:, :len(self.ids)] /= self.norms

        rare, rough = found, query.astype(np.float32)
        found = rare.astype(np.float32).reshape(len(sizes), len(self.blocks), BLOCK)
        bounds = rough @ self.most + found.max(axis=2) + ERROR
        # The most promising blocks show how near an example must be to count.
        some = min(len(self.blocks), 2 + k // BLOCK)
        best = np.argpartition(bounds, -some, axis=1)[:, -some:]
        known = np.zeros(bounds.shape, bool)
        np.put_along_axis(known, best, True, axis=1)
        self._add(found, rough, known)
        sure = np.take_along_axis(found, best[:, :, None], axis=1).reshape(len(sizes), -1)
        least = np.partition(sure, -k, axis=1)[:, -k] if sure.shape[1] > k else np.zeros(len(sizes))
        more = (bounds >= least[:, None]) & ~known
        self._add(found, rough, more)
        found[~(known | more)] = 0
        for own, others, near, enough in zip(query, rare, found.reshape(len(sizes), -1), least):
            places = np.flatnonzero((near >= enough - ERROR) & (near > 0))
            if len(places) > k:
                near = near[places]
                places = places[near >= np.partition(near, -k)[-k] - ERROR]
            # Equal texts are equally near, whatever the order in which products were added.
            near = (others[places] + self.exact[places] @ own).round(12)
            best = np.lexsort((self.order[places], -near))[:k]
            yield near[best], self.order[places[best]]

    def _add(self, found: np.ndarray, query: np.ndarray, wanted: np.ndarray) -> None:
        """Add what frequent terms contribute, for the blocks that each text wants."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            texts = np.flatnonzero(wanted[:, block])
            found[texts, block] += query[texts] @ self.blocks[block]


def _vote(vocabulary: Vocabulary, index: NearestExamples, prior: float, k: int):
    votes = lambda similarity: similarity / (1.05 - similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            scores, evidence = [], []
            for near, places in index.search(*vocabulary.count(batch["text"]), k):
                labels, weight = index.labels[places], votes(near)
                # The share of toxic examples counts as one more vote, of similarity one half.
                scores.append(min(1.0, float((weight @ labels + votes(0.5) * prior) / (weight.sum() + votes(0.5)))))
                evidence.append([{"doc_id": i, "similarity": s, "label": y} for i, s, y in zip(
                    index.ids[places].tolist(), near.tolist(), labels.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
                    [("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])))],
                names=["doc_id", "score", "evidence"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 6000,
                   neighbours: int = 15) -> DataFrame:
    """A toxicity score from 0 to 1 for every document, with the examples behind it.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; other values and nulls are left out).  Other columns are
    ignored.  At most ``max_examples`` labels are used, chosen by a hash of
    ``doc_id``; ids with contradictory labels are not used.  A text that has
    no term in common with the examples, such as an empty or null one, gets the share of toxic examples.  Without
    labels every score is 0.  Repeated rows get the same score.

    Returns ``doc_id``, ``score`` and ``evidence`` (the nearest examples).
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.min("toxic").cast("int").alias("label"), F.max("toxic").cast("int").alias("other"))
              .where("label = other").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # The sample is bounded, so it can be sent to every task.
    chosen = few_rows(spark, chosen.collect(), "doc_id long, label int")
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _example_terms, "doc_id long, label int, terms array<long>, counts array<int>").orderBy("doc_id").toArrow()
    flat = lambda name: found[name].combine_chunks().flatten().to_numpy()
    sizes, label = pc.list_value_length(found["terms"]).to_numpy(), found["label"].to_numpy()
    toxic = int(label.sum())
    clean = len(label) - toxic
    hashes = np.unique(flat("terms").view(np.uint64))
    vocabulary = Vocabulary(hashes)
    terms = vocabulary.numbers(flat("terms").view(np.uint64))
    with_toxic = np.bincount(terms, np.repeat(label, sizes), len(hashes))
    with_clean = np.bincount(terms, minlength=len(hashes)) - with_toxic
    parts = (texts.mapInArrow(_document_frequencies(vocabulary), "part int, seen binary")
             .groupBy("part").applyInArrow(_add_up, "part int, seen binary").collect())
    seen = np.zeros(len(hashes) + 1, np.int64)
    for r in parts:
        seen[r.part * PART: (r.part + 1) * PART] = np.frombuffer(r.seen, np.int64)
    idf = np.log((seen[-1] + 1) / (seen[:-1] + 0.5)).clip(0.01)
    weight = idf * np.sqrt(likelihood_ratio(with_clean, with_toxic, clean, toxic))
    index = NearestExamples(found["doc_id"].to_numpy(), label, sizes, terms, flat("counts"), weight)
    return texts.mapInArrow(_vote(vocabulary, index, toxic / max(1, clean + toxic), neighbours),
                            f"doc_id long, score double, evidence {_EVIDENCE}")
