"""A per-row parser of ``id,ts,vc`` sensor lines for Python-side tasks.

It applies the same rules as :func:`tidemark.sources.ingest.parse_sensor_lines`
(three comma-separated fields, a non-empty id, signed decimal integers that
fit BIGINT and INT) and has the ``open / close`` life cycle of a resource held
once per task.
"""

from __future__ import annotations

import re

_INT = re.compile(r"[+-]?[0-9]+\Z")
_BIGINT = (-(2 ** 63), 2 ** 63 - 1)
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


class LineParser:
    def __init__(self) -> None:
        self.opened = False
        self.lines = 0

    def open(self) -> None:
        self.opened = True

    def parse(self, line: str | None) -> tuple[str | None, int | None, int | None]:
        """``(id, ts, vc)`` for a valid line, ``(None, None, None)`` otherwise."""
        if not self.opened:
            raise RuntimeError("parser used before open()")
        self.lines += 1
        if line is None:
            return (None, None, None)
        parts = line.split(",")
        if len(parts) != 3 or parts[0] == "":
            return (None, None, None)
        ts, vc = parts[1], parts[2]
        if not (_INT.match(ts) and _INT.match(vc)):
            return (None, None, None)
        t, v = int(ts), int(vc)
        if not (_BIGINT[0] <= t <= _BIGINT[1] and _INT32[0] <= v <= _INT32[1]):
            return (None, None, None)
        return (parts[0], t, v)

    def close(self) -> None:
        self.opened = False
