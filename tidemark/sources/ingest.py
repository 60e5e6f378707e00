"""Typed ingest of raw sensor feeds, with quarantine of what does not parse.

Both parsers are pure column expressions, so they run inside whole-stage
code generation on tables and streams alike and never infer a schema.  Each
returns the input rows with a ``valid`` flag and the typed fields; callers
split valid rows from the quarantine with two filters of the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SENSOR_DDL

_INTEGER = r"^[+-]?[0-9]+\z"


def _integer_text(c: Column, sql_type: str) -> tuple[Column, Column]:
    """(is a plain signed decimal integer fitting ``sql_type``, its value)."""
    value = c.try_cast(sql_type)
    return c.rlike(_INTEGER) & value.isNotNull(), value


def record(line: Column, ddl: str) -> Column:
    """A comma-separated line as a struct of typed fields, or null if it is not one.

    Cutting the line at every comma must give exactly the fields of ``ddl``.
    Text fields stay as written.  Integer fields take an optional sign and
    digits that fit the type, with no spaces or other characters.
    """
    fields = T.StructType.fromDDL(ddl).fields
    parts = F.split(line, ",", -1)
    valid, values = F.size(parts) == len(fields), []
    for i, field in enumerate(fields):
        value = F.get(parts, F.lit(i))
        if field.dataType != T.StringType():
            fits, value = _integer_text(value, field.dataType.simpleString())
            valid = valid & fits
        values.append(value.alias(field.name))
    return F.when(valid, F.struct(*values))


def parse_sensor_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``id,ts,vc`` lines.

    A line is valid when it is a :func:`record` of these three fields and its
    id is not empty.  Adds ``id``, ``ts``, ``vc`` and ``valid`` (never null).
    """
    reading = record(F.col(line), SENSOR_DDL)
    valid = F.coalesce(reading["id"] != "", F.lit(False))
    return (df.withColumn("valid", valid)
            .withColumns({c: F.when(valid, reading[c]) for c in ("id", "ts", "vc")}))


def decode_sensor_messages(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Decode JSON reading messages.

    A message is valid when the value is one well-formed JSON object whose
    ``id`` is a JSON string, whose ``ts`` is a JSON integer fitting BIGINT and
    whose ``vc`` is absent, null, or a JSON integer fitting INT.  Member order
    and extra members do not matter; a ``vc`` given as text or as a fraction
    makes the message invalid.  Adds ``id``, ``ts``, ``vc`` and ``valid``.
    """
    # The parser ignores text after a complete top-level value, so the value is
    # wrapped as [value,0]: it holds exactly one object only if the wrapped
    # text parses to that object followed by the 0 and nothing else, and the
    # value itself ends with the object's closing brace.
    wrapped = F.expr(f"try_parse_json(concat('[', `{value}`, ',0]'))")
    v = F.try_variant_get(wrapped, "$[0]", "variant")
    ends_object = F.regexp_replace(F.col(value), r"\s+$", "").endswith("}")
    single = (wrapped.isNotNull() & ends_object
              & (F.schema_of_variant(F.try_variant_get(wrapped, "$[1]", "variant")) == "BIGINT")
              & (F.try_variant_get(wrapped, "$[1]", "bigint") == 0)
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    has_vc = F.try_variant_get(v, "$.vc", "variant").isNotNull()
    vc_null = F.is_variant_null(F.try_variant_get(v, "$.vc", "variant"))
    vc = F.try_variant_get(v, "$.vc", "int")
    ts = F.try_variant_get(v, "$.ts", "bigint")
    # a string member "id" exists only when the element is an object
    valid = (single & (kind("$.id") == "STRING")
             & (kind("$.ts") == "BIGINT") & ts.isNotNull()
             & (~has_vc | vc_null | ((kind("$.vc") == "BIGINT") & vc.isNotNull())))
    valid = F.coalesce(valid, F.lit(False))
    return (df.withColumn("valid", valid)
            .withColumn("id", F.when(valid, F.try_variant_get(v, "$.id", "string")))
            .withColumn("ts", F.when(valid, ts))
            .withColumn("vc", F.when(valid & has_vc & ~vc_null, vc)))


def split_valid(parsed: DataFrame, keep: list[str], quarantine_cols: list[str]
                ) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``keep`` columns, invalid rows with ``quarantine_cols``)."""
    good = parsed.where(F.col("valid")).select(*keep)
    bad = parsed.where(~F.col("valid")).select(*quarantine_cols)
    return good, bad
