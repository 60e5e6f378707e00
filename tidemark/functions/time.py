"""Event-time and processing-time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(epoch: Column, unit: str = "s") -> Column:
    """The UTC instant ``epoch`` seconds (``unit="s"``) or milliseconds
    (``unit="ms"``) after 1970-01-01; independent of the session time zone."""
    if unit == "s":
        return F.timestamp_seconds(epoch)
    if unit == "ms":
        return F.timestamp_millis(epoch)
    raise ValueError(f"unknown epoch unit {unit!r}")


def processing_time() -> Column:
    """Wall-clock time at which the job processes the row.

    Spark fixes it once per query (per micro-batch in streams), so rows of one
    batch share it.
    """
    return F.current_timestamp()


def floor_window_start(ts: Column, size: int) -> Column:
    """Start of the epoch-aligned window of ``size`` units holding ``ts``
    (floor modulo, so negative times fall into the window below)."""
    return ts - F.pmod(ts, F.lit(size))
