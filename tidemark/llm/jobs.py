"""Corpus jobs over the tables of a folder, ``job(spark, base_dir)``.

Each applies one operator to a whole table and returns what identifies its
result: counts, digests and scores, in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, licenses, mixing, packing, pii, topk
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.line_dedup import remove_common_lines
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.suffix_dedup import remove_repeated_passages
from tidemark.llm.toxicity import score_toxicity
from tidemark.llm.window_dedup import remove_repeated_windows

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _removed(spans: str = "removed") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the 50-byte strings that an earlier one has: sizes and a digest of the rest."""
    found = remove_repeated_passages(_documents(spark, base_dir), 50)
    return found.select(
        "doc_id", (F.octet_length("kept") + _removed()).cast("long").alias("n_bytes"), _removed().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: numbers by kind, and all places."""
    found = pii.find_personal_data(_documents(spark, base_dir))
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    base = F.filter("spans", lambda s: s.kind_no < len(pii.KINDS))
    return found.select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
                    for kind in pii.KINDS),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints, and how alike they stay when the end of a text is replaced by the next one's beginning."""
    found = fingerprints.with_next(
        fingerprints.fingerprints(_documents(spark, base_dir)).drop("anchors"), ["text", "sketch"])
    changed = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - changed),
                      F.substring(F.col("next_text"), F.lit(1), changed))
    found = (found.withColumn("edited", edited)
             .withColumn("hashes", fingerprints.word_hashes(F.col("edited")))
             .withColumn("edited_sketch", fingerprints.sketch(fingerprints.anchors(F.col("hashes")))))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def _in_steps(vector: str, steps: int) -> Column:
    """A vector's components in whole steps; what isn't finite stays as it is."""
    return F.transform(vector, lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(
        F.floor(x.cast("double") * steps).cast("double")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, in steps of 1/64."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    vectors = table.select("vec_id", _in_steps("embedding", 64).alias("vector"))
    return topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that it is linked with."""
    found = near_duplicates(_documents(spark, base_dir), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in each document, and where the best-known phrases stand."""
    labels = F.sort_array(F.array_union("base_labels", F.transform("statements", lambda s: s.label)))
    return licenses.scan_licenses(_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), "score")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Documents cut and packed into sequences of at most 2048 tokens: every piece with a digest of its ids."""
    pieces = packing.pack_sequences(_documents(spark, base_dir), tokenizer or packing.tokenizer_file(TOKENIZER), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~_held_out())
    return score_toxicity(_documents(spark, base_dir), labels).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes of each document."""
    documents, pieces = mixing.mix_sources(_documents(spark, base_dir))
    return mixing.words_taken(documents, pieces).select("doc_id", "size", "source_size", "target", "taken")


def repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the runs of 20 words that start earlier: sizes and a digest of the rest."""
    found = remove_repeated_windows(_documents(spark, base_dir), 20)
    return found.select("doc_id", "n_words", _removed().alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector, in steps of 1/256."""
    vectors = embeddings.select("vec_id", "label", _in_steps("embedding", 256).alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


COMMON_LINES_SQL = """
WITH parts AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), every AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM parts
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM every
), common AS (
  SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id < last_doc) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE last_doc IS NULL OR doc_id >= last_doc), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the lines that five or more share, but for the last: sizes and a digest of the rest."""
    found = remove_common_lines(_documents(spark, base_dir), 40, 5)
    return found.select("doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"),
                        F.sha2("text", 256).alias("kept_sha256"))
