"""Remove lines that many documents share, by levelled runs of line digests.

A line's key is the line without ASCII white space at both ends and with A-Z in
lower case.  A key of ``min_chars`` characters or more that ``min_docs``
documents hold is common: its lines stay in the document with the largest
``doc_id`` and go from all others.

The corpus passes in batches, from the largest ``doc_id`` down.  What earlier
batches hold lies in runs: tables sorted and bucketed by digest, so that they
merge with each other and with the next batch without a shuffle of their own.
A batch is anti-joined with the runs first.  Digests that these already show to be common
need no further count, because the document that keeps them came earlier; the
rest is added as the batch's own run.  Two runs of one level are compacted into
a single run of the next.

Rows without a ``doc_id`` are left out.  A null or empty text is one empty
line.  Rows that share a ``doc_id`` count as one document if they are alike in
``text``, or else as several, all of which keep or lose a line together.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.matches import let
from tidemark.session import default_parallelism, scratch_path

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters outside ASCII that have a small form, which ``lower`` would change.
OTHER_UPPER = r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]"


def lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def small_letters(value: Column) -> Column:
    """``value`` with A-Z in lower case; ``lower`` is much faster than ``translate`` where it does the same."""
    return F.when(F.rlike(value, F.lit(OTHER_UPPER)), F.translate(value, UPPER, UPPER.lower())).otherwise(F.lower(value))


def line_digest(line: Column, min_chars: int) -> Column:
    """What stands for a line's key; null if the key is too short."""
    return let(F.btrim(line, F.lit(SPACE)), lambda key: F.when(F.length(key) >= min_chars, F.md5(small_letters(key))))


class LineRuns:
    """Digests of the lines seen so far: in how many documents, and in which one last.

    Batches must come in descending order of ``doc_id``.  The runs are entries
    of the session's catalog whose files lie in the shared folder; ``close``
    takes the entries away.
    """

    def __init__(self, spark, min_docs: int):
        self.spark, self.min_docs, self.levels, self.tables = spark, min_docs, [], []

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(default_parallelism(self.spark), "digest").sortBy("digest")
         .option("path", scratch_path(self.spark, "line-run")).saveAsTable(name))
        self.tables.append(name)
        return self.spark.table(name)

    @staticmethod
    def _merged(run: DataFrame, other: DataFrame) -> DataFrame:
        """Both runs as one, by a merge join: each has a digest once."""
        other = other.select("digest", F.col("docs").alias("more"), F.col("last_doc").alias("other_doc"))
        return run.join(other, "digest", "full").select(
            "digest", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"),
            F.greatest("last_doc", "other_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Add documents: ``doc_id`` and ``digests``, each digest once."""
        own = batch.select("doc_id", F.explode("digests").alias("digest")).groupBy("digest").agg(
            F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        for run in (run for level in self.levels for run in level):
            own = own.join(run.where(F.col("docs") >= self.min_docs), "digest", "left_anti")
        run, level = self._write(own), 0
        while level < len(self.levels) and self.levels[level]:
            run, self.levels[level] = self._write(self._merged(self.levels[level].pop(), run)), []
            level += 1
        self.levels[level:level + 1] = [[run]]

    def common(self) -> DataFrame:
        """Digests of common lines and the documents that keep them."""
        runs = [run for level in self.levels for run in level]
        return reduce(self._merged, runs).where(F.col("docs") >= self.min_docs).select("digest", "last_doc")

    def close(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _without(all_lines: Column, dropped: Column) -> Column:
    """The lines between the dropped ones, whose positions are in order."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(all_lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(all_lines, a + 2, b - a - 1)))


def remove_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 3) -> DataFrame:
    """Documents without the lines that ``min_docs`` documents share, but for the last that holds them.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_lines``
    (before), ``dropped`` (positions of the lines that went, from 0, in order)
    and ``text``.  ``batches`` only divides the work.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "tag", F.xxhash64("text"))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches + 1)], 1000)).first()[0]
    cuts = set((cuts or [])[:-1])
    batch = sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    digests = stored(texts.select("doc_id", "tag", batch.alias("batch"), F.transform(
        lines("text"), lambda line: line_digest(line, min_chars)).alias("digests")), "line-digests")
    runs = LineRuns(spark, min_docs)
    for i in range(len(cuts) + 1):
        runs.add(digests.where(F.col("batch") == i).select(
            "doc_id", F.array_distinct(F.array_compact("digests")).alias("digests")))
    common = stored(runs.common(), "common-lines")
    runs.close()
    dropped = (digests.select("doc_id", "tag", F.posexplode("digests").alias("at", "digest"))
               .join(common, "digest").where("doc_id < last_doc")
               .groupBy("doc_id", "tag").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    found = texts.join(dropped, ["doc_id", "tag"], "left").withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>"))).withColumn("lines", lines("text"))
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"), "dropped",
                        F.array_join(_without(F.col("lines"), F.col("dropped")), "\n").alias("text"))
