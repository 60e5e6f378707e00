"""Exact top-k against the full table of inner products."""

import numpy as np

from tidemark.llm import topk

SCHEMA = "vec_id long, vector array<double>, score string"


def brute(queries, vectors, k):
    out = []
    for q, x in queries:
        scores = sorted((-int(np.dot(x, y)), v) for v, y in vectors if v != q)[:k]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 300)
    monkeypatch.setattr(topk, "QUERIES", 20)
    monkeypatch.setattr(topk, "STEP", 7)
    rng = np.random.default_rng(8)
    for scale in (8, 1 << 20):
        data = np.floor(rng.normal(0, scale, (900, 16)))
        data[200:500] = data[200]                      # one very common vector
        rows = [(int(i), data[i].tolist()) for i in rng.permutation(900)]
        odd = [(1000, None), (1001, [1.0, None] * 8), (1002, [float("nan")] * 16), (1020, [float("inf")] * 16),
               (None, data[0].tolist())]
        df = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], SCHEMA).repartition(4)
        got = topk.top_k(df.where("vec_id % 20 = 0"), df, 10).collect()
        assert sorted(map(tuple, got)) == brute([r for r in rows if r[0] % 20 == 0], rows, 10)


def test_reading_stops_early():
    rng = np.random.default_rng(9)
    data = np.floor(rng.normal(0, 8, (4000, 32)))
    known = topk.sorted_lists(data, 20)
    up, down = np.maximum(data[:9], 0), np.minimum(data[:9], 0)
    exact = data[:9] @ data.T
    for top_high, top_low, bottom_low, bottom_high in known:
        assert (up @ top_low.T + down @ bottom_high.T <= exact).all()
        assert (up @ top_high.T + down @ bottom_low.T >= exact).all()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [3.0], ""), (2, [], "")], SCHEMA)
    got = sorted(map(tuple, topk.top_k(df.where("vec_id = 0"), df, 5).collect()))
    assert got == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert topk.top_k(df.limit(0), df).collect() == topk.top_k(df, df.limit(0)).collect() == []
