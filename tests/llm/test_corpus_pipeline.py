"""The stages from raw documents to packed sequences: how texts reach the workers."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm.components import few_rows

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.mark.parametrize("stage", ["toxicity", "near_duplicates", "source_mix"])
def test_workers_get_texts_in_small_batches(spark, tmp_path, stage):
    # Made-up texts of 10,000 characters each, six megabytes in all.
    rows = [(i, f"word{i} " * (10_000 // len(f"word{i} ")), "a", "en", 10_000) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    try:
        dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))

        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

        assert max(r[0] for r in docs.select("text").mapInArrow(sizes, "size long").collect()) < 1_500_000
    finally:
        spark.conf.set(corpus_pipeline.BATCH_BYTES, before)


def test_few_rows_keep_types_and_nulls(spark):
    rows = [(1, "a"), (2, None)]
    table = few_rows(spark, rows, "n int, name string")
    assert table.dtypes == [("n", "int"), ("name", "string")]
    assert [tuple(r) for r in table.collect()] == rows
    assert few_rows(spark, [], "n int, name string").collect() == []
