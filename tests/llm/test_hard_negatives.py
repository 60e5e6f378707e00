"""Hard negatives against the full table of inner products."""

import numpy as np

from tidemark.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<double>, windows string, a int"


def brute(rows, every, positives, negatives):
    out = []
    for anchor, label, x in rows:
        if anchor % every:
            continue
        scores = sorted((-int(np.dot(x, y)), v, l) for v, l, y in rows if v != anchor)
        for s, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [(n, v) for n, v, l in scores if l != label and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(anchor, positive, i + 1, v, -s, -n) for i, (n, v) in enumerate(window[:negatives])]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "CANDIDATES", 250)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(0, 9, (700, 6)) + 3)
    data[100:330] = data[100]                          # one very common vector
    data[50] = 0
    rows = [(i, int(rng.integers(4)), data[i].tolist()) for i in range(700)]
    odd = [(700, 1, None), (710, 1, [1.0, None]), (720, 2, [float("nan")] * 6), (730, 2, [float("-inf")] * 6),
           (740, None, data[0].tolist()), (None, 1, data[0].tolist())]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:5]], SCHEMA).repartition(3)
    got = hn.hard_negatives(df, df.where("vec_id % 10 = 0"))
    want = brute(rows, 10, 5, 3)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_reading_stops_early():
    """With few components, most of each list stays unread."""
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 1000, (20_000, 2)))
    lists = hn.SortedLists(np.arange(len(vectors)), vectors)
    looked_up = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            looked_up.append(np.size(key))
            return np.asarray(self)[key]

    lists.vectors = vectors.view(Counted)
    found = lists.search(vectors[5], np.arange(len(vectors)) != 5, np.array([-np.inf]), np.array([np.inf]), 3)
    assert sum(looked_up) < len(vectors) / 4
    scores = np.sort(np.delete(vectors @ vectors[5], 5))[::-1]
    assert found[0][1].tolist() == scores[:3].tolist()


def test_empty_tables(spark):
    df = spark.createDataFrame([(0, 1, [1.0], "", 0), (1, 1, [2.0], "", 0)], SCHEMA)
    assert hn.hard_negatives(df, df).collect() == []
    assert hn.hard_negatives(df.limit(0), df).collect() == hn.hard_negatives(df, df.limit(0)).collect() == []
