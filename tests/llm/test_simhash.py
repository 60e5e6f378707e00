"""Near-duplicate groups against brute force over all pairs."""

import random

import numpy as np
import xxhash

from tidemark.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, node long"


def brute_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    group = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STEP", 50)
    rng = random.Random(3)
    words = [f"w{i}É" if i % 9 == 0 else f"W{i}" for i in range(300)]
    rows = [(7, None, None, 1), (9, "", None, 1), (8, " \t ", None, 1), (11, "One two", "f", 2)]
    for i in range(20, 110):
        text = rng.choices(words, k=rng.choice([1, 3, 900, 900]))
        if rng.random() < 0.6 and len(rows) > 8:
            text = (rng.choice(rows)[1] or "x").split(" ")
            text[0] = rng.choice([text[0], rng.choice(words)])
        rows.append((i, " ".join(text), "f", 0))
    rows.append(rows[-1])
    got = simhash.near_duplicates(
        spark.createDataFrame(rows + [(None, "a b c", None, None)], SCHEMA).repartition(3)).collect()
    prints = [(r[0], brute_print(r[1])) for r in rows]
    assert sorted((r.doc_id, r.fingerprint % (1 << 64)) for r in got) == sorted(prints)
    want = brute_groups(sorted(set(prints)), 2)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want) - 10
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_connect_every_close_pair(spark):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(0, 1 << 63, 20)}
    for v in list(values):
        for _ in range(12):
            for b in rng.integers(0, 64, rng.integers(1, 4)):
                v ^= 1 << int(b)
            values.add(v)
    for radius in (1, 2):
        prints = [(v, v) for v in sorted(values)]
        df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_pairs(df, radius).collect()]
        assert all((a ^ b).bit_count() <= radius for a, b in links)
        group = {v: v for v in values}
        for _ in values:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == brute_groups(prints, radius)
