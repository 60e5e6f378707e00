"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and returns
documents; the last returns the packed sequences.  ``run`` writes each stage's
result to the shared folder and continues from there, so a lost executor
repeats one stage at most.

Stages that hand texts to Python workers limit the size of the batches for the
session (``spark.sql.execution.arrow.maxBytesPerBatch``); ``run`` sets it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, pii
from tidemark.llm.components import stored
from tidemark.llm.jobs import TOKENIZER
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.toxicity import score_toxicity


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a megabyte at a time: a task holds several copies of a batch."""
    spark.conf.set(BATCH_BYTES, "1m")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.5; those without a ``doc_id`` are left out."""
    _small_batches(spark)
    scores = score_toxicity(docs.where("doc_id IS NOT NULL"), spark.read.parquet(f"{base_dir}/labels.parquet"))
    toxic = scores.where("score >= 0.5").select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    _small_batches(spark)
    kept = near_duplicates(docs, shingle=3, max_bits=2).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data and what discloses it replaced by its kind."""
    clean = pii.remove_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The texts of the mix: a document comes as often, and as far, as the mix takes it."""
    _small_batches(spark)
    _, pieces = mixing.mix_sources(docs)
    mixed = mixing.mixed_texts(docs, pieces)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece."""
    _small_batches(spark)
    return packing.pack_sequences(docs, packing.tokenizer_file(TOKENIZER), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(BATCH_BYTES)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return docs
