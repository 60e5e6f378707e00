"""Text helpers with exact, documented splitting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Cut a line at every single space, dropping trailing empty pieces.

    Trailing spaces are removed first; leading and inner empty pieces stay as
    the empty word.  An empty line gives one empty word and a line of only
    spaces gives none: ``"a  b  "`` -> ``["a", "", "b"]``, ``""`` -> ``[""]``,
    ``"  "`` -> ``[]``.  Tabs and other characters belong to the words.
    """
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def utf16_length(s: Column) -> Column:
    """Length of a string in UTF-16 code units (characters outside the basic
    plane count twice), as languages with UTF-16 strings report it."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")
