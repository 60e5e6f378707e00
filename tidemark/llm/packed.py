"""Packed exchange of many small facts about documents.

A corpus yields one or more facts for every few bytes of text: a hash and the
place it was seen at.  Sent as table rows they would cost several times the
text.  Here each task gathers the facts of some megabytes of text, splits them
by bucket, and sends one row per bucket whose columns are packed arrays; the
task that receives a bucket works on it with numpy.  A bucket stands for a
fixed amount of text, so it fits in memory whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text whose facts one task gathers before it sends them, and text that one
#: bucket stands for.
FLUSH_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

DOC_FIELDS = "docs binary, tags binary, runs binary"
#: Spans of many documents: one row for each group of documents.
SPANS = f"group int, {DOC_FIELDS}, start binary, end binary"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag`` and ``text`` of every document with an id.

    ``tag`` hashes the text, so that rows which share a ``doc_id`` but not a
    text stay apart.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
            .withColumn("tag", F.hash("text")))


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets needed for the whole text of ``docs`` (one pass over its sizes)."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + int(total) // bucket_bytes


def planes(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """The bytes of ``values``, all lowest bytes first: high zeros compress away."""
    table = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return np.ascontiguousarray(table[:, :width].T).ravel()


def unplanes(data: bytes, dtype, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    width = width or size
    table = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((table.shape[1], size), np.uint8)
    out[:, :width] = table.T
    return out.reshape(-1).view(dtype)


def runs_of(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def pack(bucket: np.ndarray, doc_id: np.ndarray, tag: np.ndarray,
         fields: dict[str, tuple[np.ndarray, int | None]]) -> pa.RecordBatch:
    """One row per bucket.  ``fields``: values and the bytes kept of each."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc_id, tag = bucket[order], doc_id[order], tag[order]
    starts = runs_of(bucket)
    ends = np.append(starts[1:], len(bucket))
    rows: dict[str, list] = {name: [] for name in ("docs", "tags", "runs", *fields)}
    for a, b in zip(starts, ends):
        first = runs_of(doc_id[a:b], tag[a:b])
        rows["docs"].append(planes(doc_id[a:b][first]).tobytes())
        rows["tags"].append(tag[a:b][first].tobytes())
        rows["runs"].append(planes(np.diff(np.append(first, b - a)).astype(np.uint32)).tobytes())
        for name, (values, width) in fields.items():
            rows[name].append(planes(values[order[a:b]], width).tobytes())
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array(bucket[starts], pa.int32())}
        | {name: pa.array(values, pa.binary()) for name, values in rows.items()})


def unpack(table: pa.Table, fields: dict[str, tuple[type, int | None]]):
    """``doc_id``, ``tag`` and the named fields of all rows of a bucket."""
    def joined(name, dtype, width=None):
        parts = [unplanes(x.as_buffer(), dtype, width) for x in table[name]]
        return np.concatenate(parts) if parts else np.zeros(0, dtype)

    runs = joined("runs", np.uint32)
    doc_id = np.repeat(joined("docs", np.int64), runs)
    tags = [np.frombuffer(x.as_buffer(), np.int32) for x in table["tags"]]
    tag = np.repeat(np.concatenate(tags), runs)
    return doc_id, tag, *(joined(name, *kind) for name, kind in fields.items())


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a flat schema."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (part.split() for part in ddl.split(", "))])


def filled(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """``batch`` with the columns of ``schema``, null where it has none."""
    return pa.RecordBatch.from_arrays(
        [batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type)
         for f in schema], schema=schema)


def settled(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Finished spans that passed through a bucket, and its packed facts."""
    done = pc.is_valid(table["group"])
    return table.filter(done).select(arrow_schema(SPANS).names), table.filter(pc.invert(done))


def pack_spans(doc_id: np.ndarray, tag: np.ndarray, start: np.ndarray, end: np.ndarray,
               groups: int) -> pa.RecordBatch:
    """Spans in the form of ``SPANS``; a document is in one of ``groups`` groups."""
    batch = pack((mixed(doc_id.view(np.uint64)) % np.uint64(groups)).astype(np.int32), doc_id, tag,
                 {"start": (start.astype(np.uint32), None), "end": (end.astype(np.uint32), None)})
    return batch.rename_columns(["group", *batch.schema.names[1:]])


def _merge(table: pa.Table) -> pa.Table:
    """The maximal runs of each document of a group, as packed pairs (start, end)."""
    doc_id, tag, start, end = unpack(table, {"start": (np.uint32, None), "end": (np.uint32, None)})
    order = np.lexsort((start, tag, doc_id))
    doc_id, tag, start, end = (x[order] for x in (doc_id, tag, start, end))
    first = runs_of(doc_id, tag)
    # Each document's offsets lie above those of the one before.
    above = np.repeat(np.arange(len(first)) << 33, np.diff(np.append(first, len(order))))
    reach = np.maximum.accumulate(above + end)
    new = np.append(True, (above + start)[1:] > reach[:-1])
    new[first] = True
    run = np.flatnonzero(new)
    pairs = np.column_stack((start[run], (reach - above)[np.append(run[1:], len(order)) - 1])).astype(np.uint32)
    cuts = np.append(np.searchsorted(run, first), len(run)).tolist()
    return pa.Table.from_pydict({
        "doc_id": pa.array(doc_id[first], pa.int64()), "tag": pa.array(tag[first], pa.int32()),
        "spans": pa.array([pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the maximal runs of its packed spans (null: it has none)."""
    merged = spans.groupBy("group").applyInArrow(_merge, "doc_id long, tag int, spans binary")
    return texts.join(merged, ["doc_id", "tag"], "left")


def pairs_of(spans: bytes | None) -> list[list[int]]:
    return np.frombuffer(spans or b"", np.uint32).reshape(-1, 2).tolist()


def text_chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list, list]]:
    """Ids, tags and UTF-8 texts of successive documents, about ``most`` bytes at a time."""
    ids, tags, texts, size = [], [], [], 0
    for batch in batches:
        columns = (batch["doc_id"].to_pylist(), batch["tag"].to_pylist(),
                   batch["text"].cast(pa.binary()))
        for doc, tag, text in zip(*columns):
            text = text.as_py()
            ids.append(doc)
            tags.append(tag)
            texts.append(text)
            size += len(text)
            if size >= most:
                yield ids, tags, texts
                ids, tags, texts, size = [], [], [], 0
    if ids:
        yield ids, tags, texts


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Polynomial:
    """Polynomial (Rabin-Karp) hashes of any slices of a sequence of 64-bit values."""

    BASE = 0x9E3779B97F4A7C15
    tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(self.tables[0]) <= n:
            Polynomial.tables = tuple(self._powers(base, n) for base in (
                self.BASE, pow(self.BASE, -1, 1 << 64)))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.tables[0][:n], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(max(n + 1, 1 << 18), base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of values[start:end]; equal slices have equal hashes."""
        return mixed((self.sums[end] - self.sums[start]) * self.tables[1][start])
