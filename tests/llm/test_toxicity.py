"""Toxicity scores: exact search, held-out accuracy on texts built here, odd rows."""

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import toxicity
from tidemark.llm.toxicity import NearestExamples, Vocabulary, score_toxicity

SCHEMA = "doc_id long, text string, label int, score double"


def test_search_equals_brute_force():
    rng = np.random.default_rng(4)
    weight = rng.random(60) + 0.1

    def draw(n):
        # The first five terms are frequent, the others rare.
        odds = np.where(np.arange(60) < 5, 12.0, 1.0)
        terms = [np.sort(rng.choice(60, rng.integers(1, 9), replace=False, p=odds / odds.sum())) for _ in range(n)]
        sizes = np.array([len(t) for t in terms])
        return sizes, np.concatenate(terms), rng.integers(1, 5, sizes.sum())

    def dense(sizes, terms, counts):
        out = np.zeros((len(sizes), 60))
        out[np.repeat(np.arange(len(sizes)), sizes), terms] = (1 + np.log(counts)) * weight[terms]
        return out / np.sqrt((out * out).sum(axis=1, keepdims=True))

    examples, queries = draw(300), draw(50)
    index = NearestExamples(range(300), [i % 2 for i in range(300)], *examples, weight)
    assert 0 < len(index.frequent) < 60
    every = dense(*queries) @ dense(*examples).T
    found = list(index.search(*queries, 7))
    assert len(found) == 50
    for all_, (scores, places) in zip(every, found):
        want = np.sort(all_)[::-1][:7]
        assert np.allclose(scores, want[want > 0])
        assert np.allclose(all_[places], scores)


def test_terms_are_words_and_their_beginnings(monkeypatch):
    monkeypatch.setattr(toxicity, "PORTION", 50)
    rng = random.Random(3)
    # Made-up texts, some far longer than a portion.
    texts = ["".join(rng.choices("abeéßİΣσ7_ .,\n日", k=n)) for n in (0, 1, 30, 400, 7, 900)] + [None, "grub grubs", "x"]

    def terms(text):
        for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
            yield from [word] + [word[:n] + "*" for n in (4, 5) if len(word) > n]

    want = [sorted(Counter(terms(t)).values()) for t in texts]
    hashes = np.unique(np.concatenate([h for _, h in toxicity.text_terms(texts)]))
    assert len(hashes) == len({t for text in texts for t in terms(text)})
    sizes, numbers, counts = Vocabulary(hashes).count(pa.array(texts))
    ends = np.cumsum(sizes)
    assert [sorted(counts[a:b].tolist()) for a, b in zip(ends - sizes, ends)] == want
    assert set(numbers.tolist()) == set(range(len(hashes)))
    sizes, numbers, counts = Vocabulary(hashes[:0]).count(pa.array(texts))
    assert not sizes.any() and len(sizes) == len(texts) and not len(numbers) + len(counts)


def test_a_vocabulary_takes_some_bytes_a_term():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64))
    assert len(pickle.dumps(Vocabulary(hashes))) < 32 * len(hashes)


def test_copy_of_a_toxic_example(spark):
    # Made-up words; no word of the toxic examples occurs in more than one of them.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))
    common = [word() for _ in range(60)]
    texts = [" ".join(rng.choices(common, k=20) + ([word(), word()] if i % 10 == 0 else [])) for i in range(200)]
    rows = [(i, t, None, None) for i, t in enumerate([*texts, *texts])]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert all((score[200 + i] >= 0.5) == (i % 10 == 0) for i in range(200))


def test_unseen_documents(spark):
    # Made-up words: "grub..." and "vex" mark the texts that are labelled toxic.
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(700):
        bad = i % 6 == 0
        words = rng.choices([f"word{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(400)], k=rng.randint(5, 80))
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["vex,", "Grub" + rng.choice("abcdefghijk") * 3])
        rows.append((i, " ".join(words), None, None))
        if i < 500:
            labels.append((i, int(bad), "x"))
    rows += [(900, None, 1, None), (901, "", 1, None), (902, "12 %%", 1, None), rows[0], (None, "vex", 1, None)]
    labels += [(1, None, "x"), (5000, 1, "x"), (None, 1, "x"), (3, 7, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = score_toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int, text string")).collect()
    assert len(got) == len(rows)
    score = {r.doc_id: r.score for r in got}
    assert all(0 <= s <= 1 for s in score.values())
    right = [(score[i] >= 0.5) == (i % 6 == 0) for i in range(500, 700)]
    assert np.mean(right) > 0.97
    assert score[900] == score[901] == score[902] < 0.5
    assert all(r.evidence for r in got if r.score >= 0.5)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text", 1, 0.5)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, none).collect()] == [0.0]
    assert score_toxicity(docs.limit(0), none).collect() == []
    one = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, one).collect()] == [pytest.approx(1.0)]


def test_frequent_terms_need_little_memory():
    # One in eleven of the made-up examples has each term, too few to keep them in a dense table.
    rng = np.random.default_rng(5)
    sizes = np.full(1100, 100)
    terms = np.concatenate([np.sort(rng.choice(1100, 100, replace=False)) for _ in sizes])
    index = NearestExamples(range(1100), [0] * 1100, sizes, terms, np.ones(len(terms), int), np.ones(1100))
    assert len(list(index.search(sizes[:1], terms[:100], np.ones(100), 3))) == 1
    assert index.exact.nbytes + index.blocks.nbytes < 1_000_000


def test_the_index_takes_few_bytes_an_entry():
    # Made-up examples with 200 terms each.
    rng = np.random.default_rng(6)
    sizes = np.full(1000, 200)
    terms = np.concatenate([np.sort(rng.choice(20_000, 200, replace=False)) for _ in sizes])
    index = NearestExamples(range(1000), [0] * 1000, sizes, terms, rng.integers(1, 9, len(terms)), np.ones(20_000))
    assert len(pickle.dumps(index)) < 6 * len(terms)
