"""The trie of conversation prefixes against brute force, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.prefix_trie import cells, prefix_trie, sketch_width

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def conversations(seed, count=120):
    """Invented turns; most conversations start like others, some are whole copies, one start is very common."""
    rng = random.Random(seed)
    out = {}
    for c in rng.sample(range(-50, 3000), count):
        path = [("user", "hi")] if rng.random() < 0.5 else []
        path += [(rng.choice(["user", "tool"]), rng.choice(["é", "no", "", "a" * 50])) for _ in range(rng.randint(0, 5))]
        if out and rng.random() < 0.3:
            path = rng.choice(list(out.values()))
        out[c] = path
    return out


def brute(paths):
    members, children = defaultdict(list), defaultdict(int)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                   leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
                  for node, convs in members.items())


def table(spark, paths):
    rows = [(c, i if i else None, role or None, text or None, "x", None)
            for c, path in paths.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in paths], "conv_id long")


@pytest.mark.parametrize("max_cells", [8, 1 << 24])
def test_matches_brute_force(spark, max_cells):
    """With a sketch of any size: one of eight cells proves almost nothing."""
    paths = conversations(max_cells)
    got = prefix_trie(*table(spark, paths), max_cells)
    assert sorted(map(tuple, got.collect())) == brute(paths)


def test_many_copies(spark):
    """A group of copies larger than what is joined at once."""
    paths = {c: [("user", "same"), ("assistant", "answer")] for c in range(2500)} | {9000: [("user", "same")], 9001: []}
    assert sorted(map(tuple, prefix_trie(*table(spark, paths)).collect())) == brute(paths)


def test_without_list_of_conversations(spark):
    turns, _ = table(spark, {5: [("user", "a")], 7: [("user", "a"), ("user", "b")]})
    odd = spark.createDataFrame([(None, 1, "user", "a", None, None)], TURNS)
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in prefix_trie(turns.union(odd)).collect())
    assert got == [(0, 5, 2), (1, 5, 2), (2, 7, 1)]
    assert prefix_trie(turns.limit(0)).collect() == []


def test_sketch_never_counts_too_low():
    digests = pa.array([hashlib.md5(str(i % 700).encode()).digest() for i in range(1000)], pa.binary())
    width = sketch_width(50, 64)
    counts = np.bincount(cells(digests, width).ravel(), minlength=4 * width)
    assert (counts[cells(digests, width)].min(axis=1)[:300] >= 2).all()
