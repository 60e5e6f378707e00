"""Removal of common lines against brute force, on small texts built here, and against SQL."""

import os
import random
import string

import pytest

from tidemark.llm import jobs
from tidemark.llm.line_dedup import LineRuns, remove_common_lines
from tests.compare import assert_same, duck
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lines string, digest int"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(seed, docs=70):
    """Invented texts of lines that differ in case and spaces, among them letters with unusual small forms."""
    rng = random.Random(seed)
    say = lambda n: "".join(rng.choices("abcÀéΣİK  ", k=n))
    shared = [say(n) for n in (3, 9, 10, 10, 11, 14, 30)] + ["ABCDEFGHIJ", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", ""]
    rows = []
    for i in range(docs):
        lines = rng.choices(shared, k=rng.randint(0, 6)) + [say(rng.randint(0, 20)) for _ in range(3)]
        lines = [rng.choice(["", " ", "\t\r"]) + rng.choice([l, l, l.translate(FOLD)]) + rng.choice(["", "\x0b\x0c "])
                 for l in lines]
        rng.shuffle(lines)
        rows.append((i * 5 - 40, "\n".join(lines), "x", i))
    return rows + [(900, None, None, None), (901, "", None, None), (902, "\n\n", "x", 1), (903, shared[6], "x", 1)]


def brute(rows, min_chars, min_docs):
    holders, key = {}, lambda line: line.strip(" \t\n\x0b\f\r").translate(FOLD)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = [i for i, line in enumerate(lines) if len(key(line)) >= min_chars
                and len(holders[key(line)]) >= min_docs and doc < max(holders[key(line)])]
        out.append((doc, len(lines), gone, "\n".join(l for i, l in enumerate(lines) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 10])
def test_matches_brute_force(spark, batches):
    rows = corpus(batches)
    df = spark.createDataFrame(rows + [(None, rows[0][1], "x", 1)], SCHEMA).repartition(3)
    got = remove_common_lines(df, 10, 4, batches)
    want = brute(rows, 10, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert any(gone for _, _, gone, _ in want)


def test_runs_are_compacted_and_known_lines_not_counted_again(spark):
    runs = LineRuns(spark, 2)
    for doc in range(10, 0, -1):
        runs.add(spark.createDataFrame([(doc * 2, ["common", f"own {doc}"]), (doc * 2 - 1, ["common"])],
                                       "doc_id long, digests array<string>"))
    assert [len(level) for level in runs.levels] == [0, 1, 0, 1]
    counted = sum(run.where("digest = 'common'").selectExpr("sum(docs)").first()[0] or 0 for level in runs.levels for run in level)
    assert counted == 2
    assert [tuple(r) for r in runs.common().collect()] == [("common", 20)]
    runs.close()
    assert not any(t.name.startswith("line_run_") for t in spark.catalog.listTables())


def test_repeated_rows_and_empty_table(spark):
    line = "a line that is long enough"
    df = spark.createDataFrame([(1, line, "", 0), (1, line, "", 0), (1, f"other\n{line}", "", 0), (2, line, "", 0)], SCHEMA)
    got = sorted((r.doc_id, r.text) for r in remove_common_lines(df, 10, 2).collect())
    assert got == [(1, ""), (1, ""), (1, "other"), (2, line)]
    assert remove_common_lines(df.limit(0)).collect() == []


def test_job_matches_sql(spark):
    folder = os.path.join(data_root(), "odd")
    assert assert_same(jobs.common_lines(spark, folder), duck(folder), jobs.COMMON_LINES_SQL) == 1000
