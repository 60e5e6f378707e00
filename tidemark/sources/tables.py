"""Fixed schemas of the raw event logs and a reader that applies them.

Schemas are declared up front and passed to the reader, never inferred from
the data.  Column names are snake_case; ``seq`` is the arrival position of a
row (unique, larger means later) and is the only notion of arrival order,
because DataFrames carry none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("seq", _L), ("user_id", _L), ("item_id", _L),
                             ("category_id", _I), ("behavior", _S), ("ts", _L)),
    "sensor_readings": _schema(("seq", _L), ("id", _S), ("ts", _L), ("vc", _I),
                               ("arrival_time", _TS)),
    "sensor_lines": _schema(("seq", _L), ("line", _S)),
    "sensor_messages": _schema(("seq", _L), ("msg_key", _S), ("msg_value", _S),
                               ("msg_time", _TS)),
    "word_lines": _schema(("seq", _L), ("line", _S)),
    "marketing_events": _schema(("seq", _L), ("user_id", _L), ("behavior", _S),
                                ("channel", _S), ("ts", _L)),
    "ad_click_log": _schema(("seq", _L), ("user_id", _L), ("ad_id", _L),
                            ("province", _S), ("city", _S), ("ts", _L)),
    "login_log": _schema(("seq", _L), ("user_id", _L), ("ip", _S),
                         ("event_type", _S), ("ts", _L)),
    "order_log": _schema(("seq", _L), ("order_id", _L), ("event_type", _S),
                         ("tx_id", _S), ("ts", _L)),
    "receipt_log": _schema(("seq", _L), ("tx_id", _S), ("pay_channel", _S),
                           ("ts", _L)),
    "switch_log": _schema(("seq", _L), ("switch", _S)),
    "limit_log": _schema(("seq", _L), ("id", _S), ("max_vc", _I)),
    "raw_log_lines": _schema(("seq", _L), ("feed", _S), ("line", _S)),
}

# The comma-separated sensor record: id, epoch-second time, water level.
SENSOR_DDL = "id STRING, ts BIGINT, vc INT"

# The fields of a raw log line, by feed.
FEED_RECORDS = {
    "behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "ad_click": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT",
    "login": "user_id BIGINT, ip STRING, event_type STRING, ts BIGINT",
    "order": "order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT",
    "receipt": "tx_id STRING, pay_channel STRING, ts BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed log as a batch DataFrame with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed log, a file or a folder of part files, as a stream.

    New part files are read as they arrive, and the offsets of files already
    read are kept in the query's checkpoint.
    """
    # As a pattern, the path may name a single file, which a stream otherwise rejects.
    return read_stream_dir(spark, os.path.join(base_dir, f"{name}.parque[t]"), name,
                           max_files_per_trigger)


def read_stream_dir(spark: SparkSession, folder: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files holding rows of log ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
