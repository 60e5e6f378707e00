"""Places of regular expressions in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def match_spans(text: Column, pattern: Column, hint: str | None = None) -> Column:
    """All matches of ``pattern``, left to right: structs (start, end, value).

    Offsets count code points, end exclusive.  The pattern must not match the
    empty string.  Matches and the texts between them alternate, so their
    lengths give the offsets.  A text without a match of ``hint`` isn't searched.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    steps = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    spans = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, x: F.when(x.value.isNull(), s).otherwise(F.struct(
            (s.at + x.gap + F.length(x.value)).alias("at"),
            F.concat(s.spans, F.array(F.struct(
                (s.at + x.gap).alias("start"), (s.at + x.gap + F.length(x.value)).alias("end"),
                x.value.alias("value")))).alias("spans"))),
        lambda s: s.spans)
    return F.when(F.rlike(text, F.lit(hint) if hint else pattern), spans).otherwise(none)
