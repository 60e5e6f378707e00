"""Source mixing: targets, permutations, and what each document gives to the mix."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long"


def test_targets_stop_at_the_cap():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.share_out([10, 1000], [5, 1], 500, 2) == pytest.approx([20, 480])
    assert mixing.share_out([0, 10], [5, 2], 15, 2) == pytest.approx([0, 15])
    assert mixing.share_out([], [], 0, 2) == []


def test_shards_add_up_and_resemble_the_mix():
    slots = [5000, 300, 0, 1200]
    counts = mixing.shard_counts(slots, 8, 3)
    assert counts.sum(axis=0).tolist() == slots
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert np.abs(counts[:, 0] / counts.sum(axis=1) - 5000 / 6500).max() < 0.07


def test_every_index_is_hit_once():
    for size in (1, 2, 3, 4, 5, 17, 1000, 4097):
        n = np.full(size, size)
        a, b = (mixing.permuted(np.arange(size), n, np.full(size, key)) for key in (1, 2))
        assert sorted(a) == sorted(b) == list(range(size))
        assert size < 20 or (a != b).mean() > 0.9 < (a != np.arange(size)).mean() + 0.01


def corpus(spark):
    rng = random.Random(6)
    rows = [(i, " \n".join(["word"] * rng.choice([0, 1, 30, 200, 900])),
             rng.choice(["a", "a", "a", "b", "é", "z", None]), -1) for i in range(400)]
    return rows, spark.createDataFrame(rows + [(500, None, "b", 1), (None, "x y", "b", 1), rows[5]],
                                       SCHEMA).repartition(3)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 60)
    rows, df = corpus(spark)
    run = lambda: mixing.words_taken(*mixing.mix_sources(df, block_words=32)).collect()
    got = run()
    assert sorted(map(repr, got)) == sorted(map(repr, run()))
    assert len(got) == 403
    by_source = defaultdict(lambda: [0, 0])
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source_size, r.target][0] += r.taken
        by_source[r.source_size, r.target][1] += r["size"]
    assert len(by_source) == 5
    for (size, target), (taken, own) in by_source.items():
        assert own == size
        assert taken == pytest.approx(target, rel=0.03)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(r["size"] for r in got))


def test_same_mix_from_other_splits(spark):
    _, df = corpus(spark)
    mixes = [mixing.words_taken(*mixing.mix_sources(df.repartition(n, "doc_id"), block_words=32)).select(
        "doc_id", "size", "taken").collect() for n in (1, 7)]
    assert sorted(mixes[0], key=repr) == sorted(mixes[1], key=repr)


def test_texts_follow_the_mix(spark):
    rows = [(i, f"  {' '.join(f'{i}:{j}' for j in range(40 * i))}\n", "ab"[i % 2], i) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("size", "pieces")
    documents, pieces = mixing.mix_sources(df, block_words=16)
    taken = {r.doc_id: r.taken for r in mixing.words_taken(documents, pieces).collect()}
    texts = mixing.mixed_texts(df, pieces)
    assert texts.columns == df.columns
    found = defaultdict(int)
    for r in texts.collect():
        words = [tuple(map(int, w.split(":"))) for w in r.text.split()]
        assert words == [(r.doc_id, words[0][1] + k) for k in range(len(words))]
        found[r.doc_id] += len(words)
    assert found == {d: n for d, n in taken.items() if n}


def test_no_documents(spark):
    documents, pieces = mixing.mix_sources(spark.createDataFrame([], SCHEMA))
    assert documents.collect() == pieces.collect() == []
