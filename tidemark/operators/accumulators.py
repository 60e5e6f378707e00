"""User aggregates: create an accumulator, add rows, merge, finish into rows.

Each task fills accumulators for the keys of its own rows, in whatever order
these come.  Only accumulators are shuffled, at most one for each key and task
(or for each ``KEYS`` keys of a task), and merged one by one; so a hot key's rows never meet in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_package

#: Accumulators that a task holds before it hands them on.
KEYS = 50_000


class UserAggregate:
    """Override all four.  Accumulators may be of any type that can be pickled;
    ``add`` and ``merge`` return the accumulator, which they may change in place."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, accumulator: Any, row: dict) -> Any:
        raise NotImplementedError

    def merge(self, accumulator: Any, other: Any) -> Any:
        raise NotImplementedError

    def finish(self, accumulator: Any) -> Iterable[tuple]:
        """The key's result rows, any number of them."""
        raise NotImplementedError


def aggregate_by(df: DataFrame, keys: list[str], logic: UserAggregate, result: str) -> DataFrame:
    """Run ``logic`` over the rows of each combination of ``keys``.

    ``result`` names and types what ``finish`` returns, as in ``CREATE TABLE``.
    Returns ``keys`` and these columns.  Null keys form a group of their own.
    """
    ship_package(df.sparkSession)
    key_fields = [df.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField("_accumulator", T.BinaryType())])
    final = T.StructType([*key_fields, *T.StructType.fromDDL(result).fields])
    partial_arrow, final_arrow = (to_arrow_schema(s) for s in (partial, final))

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}
        for rows in batches:
            for row in rows.to_pylist():
                key = tuple(row[k] for k in keys)
                held[key] = logic.add(held[key] if key in held else logic.create(), row)
            if len(held) > KEYS:
                yield batch([(*k, pickle.dumps(a)) for k, a in held.items()], partial_arrow)
                held = {}
        yield batch([(*k, pickle.dumps(a)) for k, a in held.items()], partial_arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for partials in batches:
            out = []
            for row in partials.to_pylist():
                key, other = tuple(row[k] for k in keys), pickle.loads(row["_accumulator"])
                if key == current:
                    total = logic.merge(total, other)
                    continue
                if current is not None:
                    out += [(*current, *r) for r in logic.finish(total)]
                current, total = key, other
            yield batch(out, final_arrow)
        if current is not None:
            yield batch([(*current, *r) for r in logic.finish(total)], final_arrow)

    return (df.mapInArrow(fill, partial).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(finish, final))


class Percentiles(UserAggregate):
    """Exact percentiles of a whole-number column, without interpolation.

    The accumulator counts each value, so it grows with the different values only.
    """

    def __init__(self, column: str, percents: tuple[int, ...] = (50, 90, 99)):
        self.column, self.percents = column, percents

    def create(self):
        return {}

    def add(self, accumulator, row):
        value = row[self.column]
        if value is not None:
            accumulator[value] = accumulator.get(value, 0) + 1
        return accumulator

    def merge(self, accumulator, other):
        for value, times in other.items():
            accumulator[value] = accumulator.get(value, 0) + times
        return accumulator

    def finish(self, accumulator):
        total, seen, wanted = sum(accumulator.values()), 0, sorted(self.percents)
        for value in sorted(accumulator):
            seen += accumulator[value]
            while wanted and seen >= -(-wanted[0] * total // 100):
                yield wanted.pop(0), value
