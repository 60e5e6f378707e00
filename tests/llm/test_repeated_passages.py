"""Passage and window removal against brute force, on small texts built here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import packed, suffix_dedup
from tidemark.llm.suffix_dedup import longest_previous_factors, remove_repeated_passages
from tidemark.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, lang string, tag string, spans string"


def corpus(seed: int, docs: int = 60) -> list[tuple]:
    """Invented texts that share passages of all lengths, whole copies and long runs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(80)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    shared = [say(n) for n in (5, 12, 19, 20, 21, 30, 60)] + ["-" * 130, "ab" * 70]
    rows = []
    for i in range(docs):
        parts = [say(rng.randint(0, 40)) for _ in range(3)]
        parts[1:1] = rng.sample(shared, rng.randint(0, 3))
        text = rng.choice([" ", "\n", ""]).join(parts)
        if rows and rng.random() < 0.2:
            text = rng.choice(rows)[1] or ""
        rows.append((i * 3 - 20, text, "en", "x", None))
    return rows + [(1000, None, None, None, None), (1001, "", "en", "y", "z"),
                   (1002, " \n\t", "en", "y", "z"), (None, shared[6], "en", "y", "z")]


def kept_bytes(rows, length):
    seen, out = {}, {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            s = data[p:p + length]
            seen[s] = min(seen.get(s, doc), doc)
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if seen[data[p:p + length]] < doc:
                gone[p:p + length] = True
        out[doc] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def kept_words(rows, width):
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for p in range(len(words) - width + 1):
            key = tuple(words[p:p + width])
            if key in seen:
                gone[p:p + width] = True
            seen.add(key)
        out[doc] = b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return out


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    """Several tiles, flushes and buckets, although the texts are small."""
    monkeypatch.setattr(packed, "FLUSH_BYTES", 4000)
    monkeypatch.setattr(packed, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "TILE", 300)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("together", [1, 1000])
def test_passages_match_brute_force(spark, monkeypatch, seed, together):
    monkeypatch.setattr(suffix_dedup, "TOGETHER", together)
    rows = corpus(seed)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), 50).collect()
    want = kept_bytes([r for r in rows if r[0] is not None], 50)
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_edges_of_a_common_passage_are_spread(spark, monkeypatch):
    # Made-up words around one passage that every text has.
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passage = say(30)
    rows = [(i, f"{say(12)} {passage} {say(12)}", "en", "x", None) for i in range(600)]
    monkeypatch.setattr(suffix_dedup, "TOGETHER", 20, raising=False)
    monkeypatch.setattr(packed, "bucket_count", lambda docs: 64)
    compare = suffix_dedup._compare_texts

    def limited(*settings):
        run = compare(*settings)

        def checked(table):
            if table.nbytes > 35_000:
                raise ValueError(f"{table.nbytes} bytes in one group")
            return run(table)
        return checked
    monkeypatch.setattr(suffix_dedup, "_compare_texts", limited)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), 50).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == kept_bytes(rows, 50)


@pytest.mark.parametrize("single", [False, True])
def test_texts_of_a_bucket_are_compared_in_pieces(monkeypatch, single):
    # Without long runs, whose windows are all equal and stay together.
    rows = [r for r in corpus(5, 150) if r[0] is not None and not any(x in (r[1] or "") for x in ("--", "ababab"))]
    texts = [(text or "").encode() for _, text, *_ in rows]
    ends = np.cumsum([len(t) for t in texts])
    owner, first, count, _, _ = suffix_dedup.factors(np.frombuffer(b"".join(texts), np.uint8), ends, 50, 20)
    spans = [(d, p, p + c + 49) for d, p, c in zip(owner.tolist(), first.tolist(), count.tolist())]
    if single:
        spans = [(d, p, p + 50) for d, a, b in spans for p in range(a, b - 49)]
    whole = b"".join(texts)
    column = lambda values, kind: pa.array([values], pa.list_(kind))
    table = pa.table({"doc_id": column([rows[d][0] for d, _, _ in spans], pa.int64()),
                      "tag": column([0] * len(spans), pa.int32()),
                      "start": column([a - int(ends[d]) + len(texts[d]) for d, a, _ in spans], pa.int64()),
                      "part": column([whole[a:b] for _, a, b in spans], pa.binary())})

    def limited(data, *settings):
        assert len(data) < 12_000 < len(whole)
        return longest_previous_factors(data, *settings)
    monkeypatch.setattr(suffix_dedup, "longest_previous_factors", limited)
    monkeypatch.setattr(suffix_dedup, "SORTED", 2000, raising=False)
    found = suffix_dedup._compare_texts(50, 1)(table)
    doc, _, start, end = packed.unpack(found, {"start": (np.uint32, None), "end": (np.uint32, None)})
    kept = {}
    for (i, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for a, b in zip(start[doc == i], end[doc == i]):
            gone[a:b] = True
        kept[i] = bytes(np.frombuffer(text, np.uint8)[~gone])
    assert kept == kept_bytes(rows, 50)


@pytest.mark.parametrize("seed", [3, 4])
def test_windows_match_brute_force(spark, seed):
    rows = corpus(seed)
    got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(3), 20).collect()
    want = kept_words([r for r in rows if r[0] is not None], 20)
    assert {r.doc_id: r.text for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_windows])
def test_empty_and_repeated_rows(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "en", "a", None)] * 2 + [(1, "other", "en", "a", None), (2, text, "en", "a", None)]
    got = remove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, len(r.removed)) for r in got) == [(1, 0), (1, 0), (1, 0), (2, 1)]


def test_longest_previous_factors():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 60, 200):
        data, owner = rng.integers(1, 3, n), np.sort(rng.integers(0, 6, n))[rng.permutation(n)]
        got = longest_previous_factors(data, owner, 8)
        for i in range(n):
            best = 0
            for j in np.flatnonzero(owner < owner[i]):
                m = 0
                while m < 8 and max(i, j) + m < n and data[i + m] == data[j + m]:
                    m += 1
                best = max(best, m)
            assert got[i] == best
