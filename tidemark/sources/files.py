"""File sources and sinks: text lines, delimited text and landing folders.

All readers take an explicit schema; nothing is inferred.  Malformed
delimited records fail the read by default (``mode="FAILFAST"``), or can be
kept with nulls (``PERMISSIVE``) for a quarantine step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (local, HDFS or object store)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """An unbounded feed of text lines: every file landing in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def csv_scan(spark: SparkSession, path: str, schema: str, sep: str = ",",
             mode: str = "FAILFAST", stream: bool = False) -> DataFrame:
    """Typed delimited text as a table (or a stream with ``stream=True``)."""
    reader = spark.readStream if stream else spark.read
    return (reader.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", mode).csv(path))


def csv_sink(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write rows as delimited text without a header, spaces in values included."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def generate_readings(spark: SparkSession, rows: int, sensors: int = 1000, seed: int = 7,
                      start_ts: int = 1_772_323_200, partitions: int | None = None
                      ) -> DataFrame:
    """Seeded sensor readings generated in parallel on the executors.

    Row ``n`` gets sensor ``sensor_<k>``, a time one second per
    ``sensors`` rows after ``start_ts`` and a level in 0-120, all derived
    from a seeded hash of ``n``, so the same arguments always give the same
    table, whatever the partitioning.
    """
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(rows)
    h = F.xxhash64(F.col("id"), F.lit(seed))
    return base.select(
        F.col("id").alias("seq"),
        F.concat(F.lit("sensor_"), (F.pmod(h, F.lit(sensors)) + 1).cast("string")).alias("id"),
        (F.lit(start_ts) + F.floor(F.col("id") / sensors)).cast("long").alias("ts"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(121)).cast("int").alias("vc"))
