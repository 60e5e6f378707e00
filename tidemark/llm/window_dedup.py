"""Remove repeated word windows by counting Rabin-Karp hashes.

A word goes if it lies in a window of ``width`` words whose word sequence also
starts earlier: in a document with a smaller ``doc_id``, or before it in the
same document.  The first copy stays.

Every window of every document is hashed.  Each task drops the windows that it
has already seen in an earlier document of its own, and sends the others by
hash; one task then holds every place of a hash and marks all but the first.
The marks return to their documents, where they merge into maximal runs.

Words are separated by ASCII white space.  Rows without a ``doc_id`` are left
out; rows that repeat one are ordered by a hash of their text, and exact
repeats of a row are treated alike.  A null text has no words.  Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidemark.llm import packed
from tidemark.session import ship_package

_FIELDS = {"window": (np.uint64, 7), "start": (np.uint32, None)}
_PACKED = f"bucket int, window binary, {packed.SPANS}"


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A hash for each run of ``width`` successive words."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    start = np.arange(len(words) - width + 1)
    return packed.Polynomial(codes).slices(start, start + width)


def _count_windows(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = packed.arrow_schema(_PACKED)
        for ids, tags, texts in packed.text_chunks(batches, packed.FLUSH_BYTES):
            ids, tags = np.array(ids, np.int64), np.array(tags, np.int32)
            hashes = [window_hashes(text.split(), width) for text in texts]
            sizes = np.array([len(h) for h in hashes])
            window = np.concatenate(hashes)
            doc = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
            start = (np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
            if not len(window):
                continue
            rank = np.empty(len(ids), np.int32)
            rank[np.lexsort((tags, ids))] = np.arange(len(ids))
            order = np.lexsort((rank[doc], window))
            group = packed.runs_of(window[order])
            least = np.repeat(ids[doc[order[group]]], np.diff(np.append(group, len(order))))
            later = np.zeros(len(order), bool)
            later[order] = ids[doc[order]] > least
            if later.any():
                # They need no partner, so a common passage fills no bucket.
                spans = packed.pack_spans(ids[doc[later]], tags[doc[later]], start[later],
                                          start[later] + np.uint32(width), buckets)
                yield packed.filled(spans.append_column("bucket", spans["group"]), schema)
            doc, start, window = doc[~later], start[~later], window[~later]
            yield packed.filled(packed.pack(
                (packed.mixed(window ^ np.uint64(width)) % np.uint64(buckets)).astype(np.int32),
                ids[doc], tags[doc], {"window": (window, 7), "start": (start, None)}), schema)
    return run


def _mark_repeats(width: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        schema = packed.arrow_schema(packed.SPANS)
        settled, table = packed.settled(table)
        out = [packed.filled(b, schema) for b in settled.to_batches()]
        if table.num_rows:
            doc, tag, window, start = packed.unpack(table, _FIELDS)
            order = np.lexsort((start, tag, doc, window))
            doc, tag, window, start = doc[order], tag[order], window[order], start[order]
            group = packed.runs_of(window)
            size = np.diff(np.append(group, len(doc)))
            first = np.repeat(group, size)
            later = (doc != doc[first]) | (tag != tag[first]) | (start != start[first])
            if later.any():
                out.append(packed.filled(packed.pack_spans(
                    doc[later], tag[later], start[later], start[later] + np.uint32(width), buckets), schema))
        return pa.Table.from_batches(out, schema)
    return run


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
            words, runs = text.as_py().split(), packed.pairs_of(spans.as_py())
            counts.append(len(words))
            removed.append([{"start": a, "end": b} for a, b in runs])
            edges = [0, *(x for run in runs for x in run), len(words)]
            kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "removed", "text"])


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Documents without the word windows that start earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``
    (before), ``removed`` (the maximal removed runs as word positions, end
    exclusive) and ``text`` (the remaining words joined by single spaces).
    """
    ship_package(docs.sparkSession)
    texts = packed.keyed_texts(docs)
    buckets = packed.bucket_count(texts)
    spans = (texts.mapInArrow(_count_windows(width, buckets), _PACKED)
             .groupBy("bucket").applyInArrow(_mark_repeats(width, buckets), packed.SPANS))
    return packed.with_spans(texts, spans).mapInArrow(
        _keep_rest, "doc_id long, n_words long, "
        "removed array<struct<start: long, end: long>>, text string")
