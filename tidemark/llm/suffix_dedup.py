"""Remove repeated passages by suffix order and longest previous factors.

A byte goes if it lies in a string of ``length`` bytes that also starts in an
earlier document (one with a smaller ``doc_id``); the first copy stays.

Sorting every suffix of a large corpus in one piece isn't possible, so the
suffixes are sampled and split by content:

1. Every window of ``length`` bytes picks one short anchor inside it (the one
   with the smallest hash), so equal windows pick equal anchors wherever they
   stand.  Successive windows with one anchor form a *factor*, a string of a
   few dozen bytes.  There is one factor for some twenty bytes of text.
2. Factors meet by anchor.  In suffix order equal factors are neighbours, and
   every one of them but that of the smallest document repeats an earlier one
   in full.
3. Factors that share an anchor but differ are compared byte by byte: their
   texts are fetched, their suffixes sorted, and the longest previous factor
   of each position is read off the nearest entries of smaller documents
   before and after it.  These are the edges of repeated passages.
4. The edge of a frequent passage differs in nearly every document that has it.
   Factors of such an anchor are split into their windows, which meet by
   content; repeats seen on the way are settled at once, so
   that no task gets the edges of all documents.

Documents are ordered by ``doc_id``; rows without one are left out.  Rows that
repeat a ``doc_id`` are not earlier than each other.  A null text is empty.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import packed
from tidemark.session import scratch_path, ship_package

ANCHOR = 20
#: Windows looked at in one go; a longer text is cut, and its parts overlap.
TILE = 1 << 18
#: Differing factors of one anchor that are compared in one group.
TOGETHER = 1000
#: Bytes whose suffixes are sorted in one go; sorting takes some hundred times as many.
SORTED = 1 << 19

_FIELDS = {"anchor": (np.uint32, None), "factor": (np.uint64, 6),
           "start": (np.uint32, None), "count": (np.uint32, None)}
_PACKED = f"bucket int, anchor binary, factor binary, count binary, {packed.SPANS}"
#: Spans to remove, and (with a bucket) parts of texts to compare there.
_MARKS = f"bucket int, {packed.SPANS}"
#: Parts of texts in lists, one row for each bucket; a part that is known to repeat has no text.
_PARTS = "bucket int, doc_id array<long>, tag array<int>, start array<long>, part array<binary>"
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.int64).view(np.uint64)


def _short_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every slice of ``length`` codes, built from slices of half the length."""
    out, done, power, base, part = None, 0, 1, packed.Polynomial.BASE, codes
    while power <= length:
        if length & power:
            out = part if out is None else (
                out[: len(part) - done] * np.uint64(base) + part[done:][: len(out)])
            done += power
        part = part[:-power] * np.uint64(base) + part[power:] if 2 * power <= length else part
        base = base * base % (1 << 64)
        power *= 2
    return packed.mixed(out)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach:]) \
        if reach < width else values


def factors(data: np.ndarray, ends: np.ndarray, length: int, anchor: int):
    """Factors of the texts that lie end to end in ``data``.

    Returns for each factor its text's index, the position in ``data`` of its
    first window, its number of windows, and the hashes of anchor and factor.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    codes = _BYTE_CODES[data]
    least = _sliding_min(_short_hashes(codes, anchor), length - anchor + 1)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(least)]
    inside = np.arange(length, length + len(least)) <= ends[text]
    first = packed.runs_of(least, text, inside)
    count = np.diff(np.append(first, len(least)))
    keep = inside[first]
    first, count = first[keep], count[keep]
    whole = packed.Polynomial(codes).slices(first, first + count + length - 1)
    return text[first], first, count, packed.mixed(least[first]), whole


def _tiles(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts, or overlapping parts of long ones, gathered up to the size of a tile."""
    which, at, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), TILE):
            part = text[start: start + TILE + length - 1]
            which.append(i)
            at.append(start)
            parts.append(part)
            size += len(part)
            if size >= TILE:
                yield which, at, parts
                which, at, parts, size = [], [], [], 0
    if parts:
        yield which, at, parts


def _split_factors(length: int, buckets: int):
    """Factors of the documents by bucket; repeats seen on the way are settled at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = packed.arrow_schema(_PACKED)
        for ids, tags, texts in packed.text_chunks(batches, packed.FLUSH_BYTES):
            ids, tags = np.array(ids, np.int64), np.array(tags, np.int32)
            found = []
            for which, at, parts in _tiles(texts, length):
                data = np.frombuffer(b"".join(parts), np.uint8)
                ends = np.cumsum([len(p) for p in parts])
                text, first, count, anchor, whole = factors(data, ends, length, ANCHOR)
                start = first - (ends - [len(p) for p in parts] - at)[text]
                found.append((np.array(which)[text].astype(np.int32), start.astype(np.uint32),
                              count.astype(np.uint32), anchor, whole))
            doc, start, count, anchor, whole = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((ids[doc], anchor ^ whole))
            doc, start, count, anchor, whole = (
                x[order] for x in (doc, start, count, anchor, whole))
            group = packed.runs_of(anchor, whole)
            least = np.repeat(ids[doc][group], np.diff(np.append(group, len(doc))))
            later = ids[doc] > least
            if later.any():
                # They need no partner, so a common passage fills no bucket.
                d, s = doc[later], start[later]
                spans = packed.pack_spans(ids[d], tags[d], s, s + count[later] + np.uint32(length - 1), buckets)
                yield packed.filled(spans.append_column("bucket", spans["group"]), schema)
            back = np.flatnonzero(~later)
            back = back[np.lexsort((start[back], doc[back]))]
            doc, start, count, anchor, whole = (x[back] for x in (doc, start, count, anchor, whole))
            yield packed.filled(packed.pack(
                ((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32),
                ids[doc], tags[doc],
                {"anchor": (anchor.astype(np.uint32), None), "factor": (whole, 6),
                 "start": (start, None), "count": (count, None)}), schema)
    return run


def _order_factors(length: int, buckets: int, together: int):
    """Repeated factors of one bucket, and those whose texts must be compared.

    The latter are for the same bucket, or for number ``buckets`` if an anchor
    has more than ``together`` of them: these are to be split by content.
    """
    def run(table: pa.Table) -> pa.Table:
        schema = packed.arrow_schema(_MARKS)
        bucket = table["bucket"][0]
        settled, table = packed.settled(table)
        out = [packed.filled(b, schema) for b in settled.to_batches()]
        if table.num_rows:
            rows = packed.unpack(table, _FIELDS)
            order = np.lexsort((rows[0], rows[3], rows[2]))
            doc, tag, anchor, whole, start, count = (x[order] for x in rows)
            group, same = packed.runs_of(anchor), packed.runs_of(anchor, whole)
            sizes = np.diff(np.append(same, len(doc)))
            later = doc > np.repeat(doc[same], sizes)
            end = start + count + np.uint32(length - 1)
            if later.any():
                out.append(packed.filled(packed.pack_spans(
                    doc[later], tag[later], start[later], end[later], buckets), schema))
            # Anchors with more than one factor, not all of one document.
            kinds = np.diff(np.append(np.searchsorted(same, group), len(same)))
            mixed = (kinds > 1) & (np.minimum.reduceat(doc, group)
                                   != np.maximum.reduceat(doc, group))
            members = np.diff(np.append(group, len(doc)))
            open_ = np.repeat(mixed, members) & ~later
            many = np.repeat(np.add.reduceat(open_.astype(np.int64), group) > together, members)
            for chosen, target in ((open_ & ~many, bucket), (open_ & many, pa.scalar(buckets, pa.int32()))):
                if chosen.any():
                    wanted = packed.pack_spans(doc[chosen], tag[chosen], start[chosen], end[chosen], buckets)
                    out.append(packed.filled(wanted.append_column(
                        "bucket", pa.repeat(target, len(wanted))), schema))
        return pa.Table.from_batches(out, schema)
    return run


def _wanted_parts(table: pa.Table) -> pa.Table:
    """For each document of a group, the parts to compare as packed triples (bucket, start, end)."""
    rows = []
    for i in range(len(table)):
        doc_id, tag, start, end = packed.unpack(
            table.slice(i, 1), {"start": (np.uint32, None), "end": (np.uint32, None)})
        rows.append((doc_id, tag, np.full(len(tag), table["bucket"][i].as_py(), np.uint32), start, end))
    doc_id, tag, bucket, start, end = (np.concatenate(x) for x in zip(*rows))
    order = np.lexsort((start, tag, doc_id))
    doc_id, tag = doc_id[order], tag[order]
    triples = np.column_stack((bucket, start, end))[order]
    first = packed.runs_of(doc_id, tag)
    return pa.Table.from_pydict({
        "doc_id": pa.array(doc_id[first], pa.int64()), "tag": pa.array(tag[first], pa.int32()),
        "wanted": pa.array([triples[a:b].tobytes() for a, b in zip(first, [*first[1:], len(order)])], pa.binary())})


def _split_windows(parts: list[tuple], length: int, buckets: int) -> Iterator[tuple]:
    """Single windows of the parts, dealt out by content; later ones of equal windows come without text."""
    windows = [(doc, tag, start + i, part[i: i + length])
               for doc, tag, start, part in parts for i in range(len(part) - length + 1)]
    least: dict[bytes, int] = {}
    for doc, _, _, window in windows:
        least[window] = min(doc, least.get(window, doc))
    for doc, tag, start, window in windows:
        if least[window] < doc:
            yield doc % buckets, doc, tag, start, None
        else:
            yield crc32(window) % buckets, doc, tag, start, window


def _cut_texts(length: int, buckets: int):
    """The wanted parts of each text, gathered by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, split = [], []
            for doc, tag, text, wanted in zip(batch["doc_id"].to_pylist(), batch["tag"].to_pylist(),
                                              batch["text"].cast(pa.binary()), batch["wanted"]):
                text = text.as_py()
                for bucket, a, b in np.frombuffer(wanted.as_py(), np.uint32).reshape(-1, 3).tolist():
                    if bucket == buckets:
                        split.append((doc, tag, a, text[a:b]))
                    else:
                        rows.append((bucket, doc, tag, a, text[a:b]))
            rows += _split_windows(split, length, buckets)
            rows.sort(key=itemgetter(0))
            for i in range(0, len(rows), 100_000):
                bucket, *columns = zip(*rows[i: i + 100_000])
                bucket = np.array(bucket, np.int32)
                first = packed.runs_of(bucket)
                ends = pa.array(np.append(first, len(bucket)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), *(
                    pa.ListArray.from_arrays(ends, pa.array(c, t))
                    for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary())))],
                    names=["bucket", "doc_id", "tag", "start", "part"])
    return run


def suffix_array(data: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in suffix order, and each one's common prefix with the one before.

    ``data`` holds values from 0 to 511.  Suffixes are told apart by their first
    ``most`` values or a little more.
    """
    n, reach = len(data), 7
    padded = np.append(data, np.zeros(reach, np.int64)).astype(np.int64)
    first = np.zeros(n, np.int64)
    for i in range(reach):
        first = first << 9 | padded[i: i + n]
    ranks = [np.unique(first, return_inverse=True)[1].astype(np.int32)]
    while reach < most and ranks[-1].max(initial=0) + 1 < n:
        pair = ranks[-1].astype(np.int64) * (n + 1)
        pair[: max(0, n - reach)] += ranks[-1][reach:] + 1
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
        reach *= 2
    order = np.argsort(ranks[-1], kind="stable")
    common = np.zeros(n, np.int64)
    if n > 1:
        left, right, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
        for rank in reversed(ranks):
            a, b = np.minimum(left + shared, n - 1), np.minimum(right + shared, n - 1)
            same = (rank[a] == rank[b]) & (np.maximum(left, right) + shared < n)
            shared += np.where(same, reach, 0)
            reach //= 2
        # Fewer than seven more values can be equal.
        for _ in range(6):
            a, b = np.minimum(left + shared, n), np.minimum(right + shared, n)
            going = (padded[a] == padded[b]) & (np.maximum(left, right) + shared < n)
            if not going.any():
                break
            shared += going
        common[1:] = np.minimum(shared, n - np.maximum(left, right))
    return order, common


def _match_before(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Common prefix of each entry with the nearest one before it that has a smaller owner."""
    n = len(owner)
    least, shared, step = [owner], [common], 1
    while 2 * step <= n:
        for table in (least, shared):
            longer = table[-1].copy()
            np.minimum(longer[step:], table[-1][:-step], out=longer[step:])
            table.append(longer)
        step *= 2
    at, match = np.arange(n), np.full(n, np.iinfo(common.dtype).max, common.dtype)
    for lows, prefixes in zip(reversed(least), reversed(shared)):
        skip = np.flatnonzero((at >= step) & (lows[np.maximum(at - 1, 0)] >= owner))
        match[skip] = np.minimum(match[skip], prefixes[at[skip]])
        at[skip] -= step
        step //= 2
    return np.where(at > 0, np.minimum(match, common[at]), 0)


#: Entries of the suffix order looked at in one go, if it can be cut.
ENTRIES = 1 << 17


def longest_previous_factors(data: np.ndarray, owner: np.ndarray, most: int, least: int = 1) -> np.ndarray:
    """For each position, the longest match that starts in a smaller owner.

    Matches are measured up to ``most``; those below ``least`` count as 0.
    """
    order, common = suffix_array(data, most)
    common = np.where(common < least, 0, common).astype(np.int32)
    # Nothing matches across an entry that has nothing in common with the one before.
    paired = (common > 0) | np.append(common[1:] > 0, False)
    order, common = order[paired], common[paired]
    owner = np.unique(owner, return_inverse=True)[1].astype(np.int32)[order]
    out = np.zeros(len(data), np.int64)
    cuts = np.flatnonzero(common == 0)
    cuts = np.append(cuts[packed.runs_of(cuts // ENTRIES)], len(order))
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, same = owner[a:b], common[a:b]
        before = _match_before(own, same)
        after = _match_before(own[::-1], np.append(same[:1], same[1:][::-1]))[::-1]
        out[order[a:b]] = np.minimum(np.maximum(before, after), most)
    return out


def _cuts(starts: np.ndarray, size: int) -> np.ndarray:
    """Where to cut a sequence whose members start at ``starts`` into pieces of about ``size``."""
    return packed.runs_of(starts // size)


def _comparable(parts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Indexes of parts in groups of about ``SORTED`` bytes; no window of one group is in another.

    Equal windows have equal anchors, so parts with different anchors have none
    in common.  Neither have different parts that are a single window each.
    """
    sizes = np.array([len(p) for p in parts])
    anchor, whole = np.zeros(len(parts), np.uint64), np.zeros(len(parts), np.uint64)
    ends = np.cumsum(sizes)
    cuts = np.append(_cuts(ends - sizes, TILE), len(parts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        text, _, _, anchors, wholes = factors(
            np.frombuffer(b"".join(parts[a:b]), np.uint8), np.cumsum(sizes[a:b]), length, ANCHOR)
        anchor[a + text], whole[a + text] = anchors, wholes
    order = np.lexsort((whole, anchor))
    anchor, whole = anchor[order], whole[order]
    first = packed.runs_of(anchor)
    single = np.repeat(np.maximum.reduceat(sizes[order], first) == length, np.diff(np.append(first, len(order))))
    group = packed.runs_of(anchor, np.where(single, whole, 0))
    starts = (np.cumsum(sizes[order]) - sizes[order])[group]
    yield from np.split(order, group[_cuts(starts, SORTED)][1:])


def _repeated_windows(doc: np.ndarray, parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that start in an earlier document's part: the part's index and the place in it."""
    sizes = np.array([len(p) for p in parts])
    # A zero after each part, above which the bytes count from one.
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1) - 1
    data[ends] = 0
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    match = longest_previous_factors(data, doc[part], length, length)
    hit = np.flatnonzero((match >= length) & (np.arange(len(data)) + length <= ends[part]))
    return part[hit], hit - (ends - sizes)[part[hit]]


def _compare_texts(length: int, buckets: int):
    """Windows of the parts in one bucket that start in an earlier document's part."""
    def run(table: pa.Table) -> pa.Table:
        doc, tag, start, parts = (pa.concat_arrays([c.flatten() for c in table[name].chunks])
                                  for name in ("doc_id", "tag", "start", "part"))
        doc, tag, start = doc.to_numpy(), tag.to_numpy(), start.to_numpy()
        known = parts.is_null().to_numpy(zero_copy_only=False)
        docs, tags, places = [doc[known]], [tag[known]], [start[known]]
        if not known.all():
            doc, tag, start, parts = doc[~known], tag[~known], start[~known], parts.drop_null().to_pylist()
            for some in _comparable(parts, length):
                part, place = _repeated_windows(doc[some], [parts[i] for i in some], length)
                docs.append(doc[some[part]])
                tags.append(tag[some[part]])
                places.append(start[some[part]] + place)
        doc, tag, at = (np.concatenate(x) for x in (docs, tags, places))
        schema = packed.arrow_schema(packed.SPANS)
        return pa.Table.from_batches([packed.filled(packed.pack_spans(
            doc, tag, at, at + length, buckets), schema)] if len(doc) else [], schema)
    return run


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
            text, runs = text.as_py(), packed.pairs_of(spans.as_py())
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(removed, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document has.

    ``docs`` needs ``doc_id`` and ``text``; ``length`` is the
    shortest repeated string in bytes.  Returns ``doc_id``, ``removed`` (the maximal removed runs as
    byte offsets, end exclusive) and ``kept`` (the remaining bytes).
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    spark = docs.sparkSession
    ship_package(spark)
    texts = packed.keyed_texts(docs)
    buckets = packed.bucket_count(texts)
    folder = scratch_path(spark, "repeated-passages")
    (texts.mapInArrow(_split_factors(length, buckets), _PACKED)
     .groupBy("bucket").applyInArrow(_order_factors(length, buckets, TOGETHER), _MARKS)
     .write.parquet(folder))
    marks = spark.read.parquet(folder)
    wanted = marks.where("bucket IS NOT NULL").groupBy("group").applyInArrow(
        _wanted_parts, "doc_id long, tag int, wanted binary")
    edges = (texts.join(wanted, ["doc_id", "tag"])
             .mapInArrow(_cut_texts(length, buckets), _PARTS)
             .groupBy("bucket").applyInArrow(_compare_texts(length, buckets), packed.SPANS))
    spans = marks.where("bucket IS NULL").drop("bucket")
    return packed.with_spans(texts, spans.unionByName(edges)).mapInArrow(
        _keep_rest, "doc_id long, removed array<struct<start: long, end: long>>, kept binary")
