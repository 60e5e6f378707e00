"""General per-key processing with state and timers, on tables and streams.

A :class:`KeyedProcess` gets one key's rows in arrival order, with that key's
state - a value, a list and a map - and timers that it can set, move and
delete.  A timer due at ``t`` fires before the first row whose time is ``t`` or
later, so results don't depend on how a stream is cut into batches.

:func:`run_keyed` runs a process over a table or a stream with Spark's
``transformWithState``.  State is typed and lives in the state store, where it
survives a restart from the checkpoint.  Between rows of one batch, timers fire
as the rows' own times pass them; a key that gets no more rows is woken by Spark
once the watermark passes its next timer.  On a table, timers still set after a
key's last row fire at the end.

State is read once for each key and batch and only what changed is written back.
One key's rows are handled by one task, as its logic may depend on all earlier
ones; they pass through in order and are never held together on a table.  Those of
one batch of a stream come unordered and wait for their turn in compressed form.  The
operators of this package that have a parallel formulation use it instead.
"""

from __future__ import annotations

import heapq
import pickle
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from ..session import ship_package

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyState:
    """Value, list and map state of one key, plus its timers (microseconds).

    ``value``, ``items`` and ``mapping`` may be changed in place or replaced.
    ``watermark`` is the time before which no further rows come, or ``None``.
    """

    def __init__(self, value=None, items=(), mapping=None, timers=(), watermark: int | None = None):
        self.value, self.items, self.mapping = value, list(items), dict(mapping or {})
        self.timers: list[int] = sorted(timers)
        self.watermark = watermark

    def register_timer(self, due: int) -> None:
        if due not in self.timers:
            self.timers.append(due)
            self.timers.sort()

    def delete_timer(self, due: int) -> None:
        if due in self.timers:
            self.timers.remove(due)


class KeyedProcess:
    """Override ``process`` and optionally ``on_timer``; both return output rows.

    The types of the value, of the list's items and of the map's keys and
    values are written as in ``CREATE TABLE``.  What a process doesn't use may be
    ``None``, which saves reading it; without timers a stream needs no watermark.

    With ``many_rows``, rows come to Python in columns.  That takes a fraction of the
    time for each row but more for each key, so it pays for keys with dozens of rows in a batch.
    A stream keeps to the form it began with: Spark rejects a checkpoint of the other one.
    """

    value_type = "BIGINT"
    item_type: str | None = "BIGINT"
    mapping_types: tuple[str, str] | None = ("BIGINT", "BIGINT")
    timed = True
    many_rows = False

    def process(self, key, row: Row, state: KeyState) -> list[tuple]:
        raise NotImplementedError

    def on_timer(self, key, due: int, state: KeyState) -> list[tuple]:
        return []


def _wake_ups(timers: list[int]) -> set[int]:
    """Spark's timers are in milliseconds; none may come before its due time."""
    return {-(-due // 1000) for due in timers}


#: Rows of a key sorted in one go, and rows compressed together.
RUN = 50_000
PIECE = 250


def _in_order(rows: Iterable[Row]) -> Iterator[Row]:
    """A key's rows by ``seq``.  If there are many, all but a few of them are kept compressed."""
    rows, arrival, runs = iter(rows), attrgetter("seq"), []
    while run := sorted(islice(rows, RUN), key=arrival):
        if not runs and len(run) < RUN:
            return iter(run)
        runs.append([zlib.compress(pickle.dumps(run[i: i + PIECE]), 1) for i in range(0, len(run), PIECE)])
        run.clear()  # before the next ones come
    return heapq.merge(*map(_unpacked, runs), key=arrival)


def _unpacked(pieces: list[bytes]) -> Iterator[Row]:
    for piece in pieces:
        yield from pickle.loads(zlib.decompress(piece))


class _Runner(StatefulProcessor):
    """Drives a :class:`KeyedProcess` from Spark's calls."""

    def __init__(self, proc: KeyedProcess, time_field: str, columns: list[str], streaming: bool):
        self.proc, self.time_field, self.streaming = proc, time_field, streaming
        self.columns = columns

    def init(self, handle) -> None:
        self.handle = handle
        self.value = handle.getValueState("value", f"v {self.proc.value_type}")
        self.items = handle.getListState("items", f"v {self.proc.item_type}") if self.proc.item_type else None
        self.mapping = (handle.getMapState("mapping", *(f"v {t}" for t in self.proc.mapping_types))
                        if self.proc.mapping_types else None)
        self.timers = handle.getListState("timers", "v BIGINT") if self.proc.timed else None

    def _load(self, times) -> KeyState:
        value = self.value.get()
        watermark = times.getCurrentWatermarkInMs() * 1000 if self.streaming and self.timers else None
        items, timers = ([x[0] for x in store.get()] if store else [] for store in (self.items, self.timers))
        mapping = {k[0]: v[0] for k, v in self.mapping.iterator()} if self.mapping else {}
        state = KeyState(value[0] if value else None, items, mapping, timers, watermark)
        self.before = KeyState(state.value, state.items, state.mapping, state.timers)
        return state

    def _save(self, state: KeyState) -> None:
        before = self.before
        if state.value != before.value:
            self.value.clear() if state.value is None else self.value.update((state.value,))
        for store, now, then in ((self.items, state.items, before.items), (self.timers, state.timers, before.timers)):
            if now != then:
                store.put([(x,) for x in now]) if now else store.clear()
        for k in before.mapping.keys() - state.mapping.keys():
            self.mapping.removeKey((k,))
        for k, v in state.mapping.items():
            if k not in before.mapping or before.mapping[k] != v:
                self.mapping.updateValue((k,), (v,))
        if self.streaming and self.timers:
            now, then = _wake_ups(state.timers), _wake_ups(before.timers)
            for due in now - then:
                self.handle.registerTimer(due)
            # Those that have passed are Spark's to end.
            for due in then - now:
                if due * 1000 > state.watermark:
                    self.handle.deleteTimer(due)

    def _fire(self, key, state: KeyState, until: float) -> Iterator[Row]:
        while state.timers and state.timers[0] <= until:
            yield from map(self._row, self.proc.on_timer(key, state.timers.pop(0), state))

    def _row(self, values: tuple) -> Row:
        return Row(**dict(zip(self.columns, values)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        key, state = key[0], self._load(timerValues)
        for row in _in_order(rows) if self.streaming else rows:
            if state.timers:
                yield from self._fire(key, state, row[self.time_field])
            yield from map(self._row, self.proc.process(key, row, state))
        if not self.streaming:
            yield from self._fire(key, state, float("inf"))
        self._save(state)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = self._load(timerValues)
        yield from self._fire(key[0], state, state.watermark)
        self._save(state)

    def close(self) -> None:
        pass


class _ColumnRunner(_Runner):
    """The same for rows that come and go as pandas tables."""

    def __init__(self, proc: KeyedProcess, time_field: str, columns: list[str], streaming: bool, fields: list[str]):
        super().__init__(proc, time_field, columns, streaming)
        self.fields = fields

    def _rows(self, tables: Iterable[pd.DataFrame]) -> Iterator[Row]:
        for table in tables:
            yield from map(Row(*self.fields), *(_values(table[f]) for f in self.fields))

    def _row(self, values: tuple) -> tuple:
        return values

    def _tables(self, found: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        while some := list(islice(found, RUN)):
            yield pd.DataFrame(some, columns=self.columns, dtype=object)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        return self._tables(super().handleInputRows(key, self._rows(rows), timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._tables(super().handleExpiredTimer(key, timerValues, expiredTimerInfo))


def _values(column: pd.Series) -> list:
    """The values of a column; pandas holds whole numbers as doubles if some are null."""
    if column.dtype.kind == "f":
        return [None if v != v else int(v) for v in column]
    return column.tolist()


def _column_fields(schema: T.StructType, key: str, time_field: str) -> list[str] | None:
    """The fields to hand over in columns, or ``None`` if pandas might not keep all values as they are.

    Doubles hold any INT, but not any BIGINT, so only columns that are never null may be of that type.
    Timestamps are there for the watermark; a process gets the time as a whole number.
    """
    fields = [f for f in schema if not isinstance(f.dataType, T.TimestampType)]
    kept = all(isinstance(f.dataType, (T.StringType, T.IntegerType)) or f.name in ("seq", time_field) for f in fields)
    return [f.name for f in fields] if kept and isinstance(schema[key].dataType, T.StringType) else None


def use_typed_state(spark: SparkSession) -> None:
    """Let the session keep typed state and timers, which only this state store can."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.streams.active  # starts what tables need too to reach their state


def run_keyed(df: DataFrame, key: str, proc: KeyedProcess, time_field: str,
              schema: T.StructType | str, fields: list[str]) -> DataFrame:
    """Run ``proc`` over a table or a stream, per ``key`` in order of ``seq``.

    ``fields`` are the columns handed to the process (``seq`` and
    ``time_field`` included, the latter in whole microseconds if there are
    timers).  A stream with timers must carry a watermark on one of them that is the same instant.
    """
    spark = df.sparkSession
    ship_package(spark)
    use_typed_state(spark)
    rows = df.select(key, *[f for f in fields if f != key])
    if not df.isStreaming:
        rows = rows.repartition(key).sortWithinPartitions(key, "seq")
    columns = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fieldNames()
    time_mode = "eventTime" if df.isStreaming and proc.timed else "none"
    in_columns = _column_fields(rows.schema, key, time_field) if proc.many_rows else None
    if in_columns:
        return rows.groupBy(key).transformWithStateInPandas(
            _ColumnRunner(proc, time_field, columns, df.isStreaming, in_columns), schema, "append", time_mode)
    return rows.groupBy(key).transformWithState(
        _Runner(proc, time_field, columns, df.isStreaming), schema, "append", time_mode)


class RisingLevelAlert(KeyedProcess):
    """Sample process: alert when the level rises for ``duration_us`` with no
    flat or falling reading (value state: last level; list state: recent
    levels; map state: readings per level; one timer)."""

    def __init__(self, duration_us: int = 5_000_000):
        self.duration_us = duration_us

    def process(self, key, row, state):
        if row.vc is None:
            return []
        rising = state.value is None or row.vc > state.value
        if rising and not state.timers:
            state.register_timer(row.t_us + self.duration_us)
        elif not rising:
            for due in list(state.timers):
                state.delete_timer(due)
        state.value = row.vc
        state.items = (state.items + [row.vc])[-3:]
        state.mapping[row.vc] = state.mapping.get(row.vc, 0) + 1
        return []

    def on_timer(self, key, due, state):
        return [(key, due)]


class SilentKeys(KeyedProcess):
    """Reports a key once no row has come for ``silence_us``.

    Each row moves the key's only timer.  The report covers the rows since the
    last one: their number (value state), the ``top`` greatest levels (list
    state) and how many different levels there were (map state).
    """

    many_rows = True

    def __init__(self, silence_us: int = 5_000_000, top: int = 3):
        self.silence_us, self.top = silence_us, top

    def process(self, key, row, state):
        for due in list(state.timers):
            state.delete_timer(due)
        state.register_timer(row.t_us + self.silence_us)
        state.value = (state.value or 0) + 1
        level = row.vc
        if level is not None:
            state.items = sorted([*state.items, level], reverse=True)[:self.top]
            state.mapping[level] = state.mapping.get(level, 0) + 1
        return []

    def on_timer(self, key, due, state):
        report = (key, due, state.value, state.items, len(state.mapping))
        state.value, state.items, state.mapping = None, [], {}
        return [report]


def with_time_us(df: DataFrame, time: str) -> DataFrame:
    """Add ``t_us``, a timestamp column as epoch microseconds."""
    return df.withColumn("t_us", F.unix_micros(F.col(time)))
