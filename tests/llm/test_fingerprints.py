"""Syncmer fingerprints: context-free anchors, likeness, and the order of documents."""

import random

from pyspark.sql import functions as F

from tidemark.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, anchors string, hash int"


def test_anchors_do_not_depend_on_context(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    passage, rows = words(60), []
    for i in range(8):
        rows.append((i, " ".join(words(i * 3) + passage + words(5)), None, None))
    found = {r.doc_id: {(a.position - 3 * r.doc_id, a.hash) for a in r.anchors}
             for r in fp.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}
    inside = [{(p, h) for p, h in found[i] if 0 <= p <= 56} for i in range(8)]
    assert all(x == inside[0] for x in inside) and len(inside[0]) > 15
    at = sorted(p for p, _ in inside[0])
    assert max(b - a for a, b in zip(at, at[1:])) <= fp.SIZE


def test_short_texts_have_an_anchor(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(i % 7)), None, None) for i in range(140)]
    found = fp.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(bool(r.sketch) == (r.doc_id % 7 > 0) for r in found)
    own = [tuple(r.sketch) for r in found if r.sketch]
    assert len(set(own)) == len(own)


def test_likeness_follows_shared_text(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10_000)}" for _ in range(800)]
    texts = [" ".join(words[:400]), " ".join(words[:300] + words[400:500]), " ".join(words[400:]), "", "one two"]
    df = fp.fingerprints(spark.createDataFrame(
        [(i, t, None, None) for i, t in enumerate([*texts, texts[0], None])], SCHEMA)).select("doc_id", "sketch")
    pairs = df.crossJoin(df.select(F.col("doc_id").alias("b"), F.col("sketch").alias("other")))
    like = {(r.doc_id, r.b): r.x for r in pairs.select("doc_id", "b", fp.likeness(
        F.col("sketch"), F.col("other")).alias("x")).collect()}
    assert like[0, 5] == like[3, 6] == like[4, 4] == 1
    assert 0.45 < like[0, 1] < 0.75 and like[0, 2] == like[0, 3] == like[0, 4] == 0


def test_next_document(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_BYTES", 200)
    ids = random.Random(4).sample(range(-500, 10 ** 12), 150) + list(range(90))
    rows = [(i, f"text {i}" * (i % 4), None, 1) for i in set(ids)]
    df = fp.keyed_texts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.doc_id: r.next_doc_id for r in fp.with_next(df, ["doc_id", "text"]).collect()}
    order = sorted(set(ids))
    assert got == dict(zip(order, order[1:] + order[:1]))
    one = fp.with_next(df.where("doc_id = 7"), ["text"]).collect()
    assert [r.next_text for r in one] == [r.text for r in one]
    assert fp.with_next(df.limit(0), ["text"]).collect() == []
    twice = df.where("doc_id < 3 AND doc_id >= 0").unionAll(df.where("doc_id = 1"))
    assert sorted(r.next_text for r in fp.with_next(twice, ["text"]).collect()) == ["", "text 1", "text 1", "text 2" * 2]
