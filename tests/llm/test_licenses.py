"""Licence rules: phrases against brute force, priorities and containment."""

import random
import re

from tidemark.llm import licenses

BSD = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
SCHEMA = "doc_id long, text string, mit string, score string"


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), sorted({x for _, x in found}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(7)
    parts = ["MIT", "mit", "License", "license", "Apache", "general", "Public", "GNU", "é", "x", "ſ", "K", "7", "İ", "licence"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n", ", ", "", "_"]) for _ in range(rng.randint(0, 40))),
             None, None) for i in range(500)]
    rows += [(600, None, None, None), (None, "MIT license", "", ""), rows[2]]
    got = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = {r[0]: brute(r[1]) for r in rows}
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want[r.doc_id]
        assert 0 <= r.score <= 1 and (r.score > 0 or not r.n_base)


def test_statements(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
        "Released under the MIT License.": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "under the GNU Lesser General Public License v2.1 license": ["lgpl-2.1"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "License: BSD-3-Clause. Also see the zlib license.": ["bsd-3-clause", "zlib"],
        "Creative Commons Attribution-ShareAlike 4.0 license": ["cc-by-sa-4.0"],
        "Licensed under the cddl v1.1": ["cddl-1.1"],
        "Released under the GNU GPL v2": ["gpl-2.0"],
        "distributed under the GNU General\n  Public License, version 3": ["gpl-3.0"],
        "Available under Creative\nCommons Attribution 4.0": ["cc-by-4.0"],
        "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and": ["mit"],
        BSD: ["bsd-2-clause"],
        f"{BSD}\n3. The name may not be used to endorse or promote products": ["bsd-3-clause"],
        f"{BSD}\n3. All advertising materials must say so. 4. Not to endorse or promote products": ["bsd-4-clause"],
        "Altered source versions must be plainly marked as such, and must not be\n misrepresented as being the original software.": ["zlib"],
        "He submits a license to permit apaches.": [],
        "": [],
    }
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(cases)], SCHEMA)
    got = {r.doc_id: sorted({s.label for s in r.statements}) for r in licenses.scan_licenses(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert sum(len(forms) for _, _, forms in licenses.rules()) > 200
    assert licenses.scan_licenses(df.limit(0)).collect() == []
