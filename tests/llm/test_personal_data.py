"""Personal data by brute force with another regex engine, and disclosing words."""

import random
import re

from pyspark.sql import functions as F

from tidemark.llm import pii

SCHEMA = "doc_id long, text string, tag string, spans string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected(text):
    spans = []
    for n, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((m.start(), n, m.end(), kind))
    return sorted(spans)


def test_forms_match_brute_force(spark):
    # Made-up fragments; none of the data belongs to anybody.
    rng = random.Random(4)
    parts = ["a@b.cc", "x_y@", "@", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "1.2.3.4",
             "256.1.1.1", "0.0.0.0.7.7.7", "é", "𝄞", " ", "-", "_", "%", "12", "+", "(", "m.n@d-e.f.g_h@i.jj", "\n", "9" * 30]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14))), "", "") for i in range(600)]
    rows += [(700, None, "", ""), (701, "7" * 50_000 + "a" * 50_000 + ".b" * 20_000, "", ""), rows[3]]
    rows += [(702, "q@" + "b." * 9000 + "c", "", "")]
    got = pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = {r[0]: expected(r[1]) for r in rows}
    for r in got:
        assert [tuple(s) for s in r.spans if s.kind != "term"] == want[r.doc_id], r.doc_id


def test_words_that_disclose_a_value_go_too(spark):
    # Made-up people and numbers.
    rng = random.Random(5)
    filler = [f"common{chr(97 + i)}" for i in range(20)]
    say = lambda: " ".join(rng.choices(filler, k=12))
    rows = [(i, f"{say()} Zebulon +1 555 010 0{100 + i % 2} {say()}" if i < 6 else say(), None, "x") for i in range(200)]
    rows += [(300 + i, f"{rows[50][1]} Quentin one@two.example {say() if i else rows[50][1]}", None, "x") for i in range(1)]
    df = spark.createDataFrame(rows + [(None, "x", None, None)], SCHEMA)
    clean = {r.doc_id: r for r in pii.remove_personal_data(df).collect()}
    assert len(clean) == len(rows)
    for i in range(6):
        assert "[term] [phone]" in clean[i].text and "Zebulon" not in clean[i].text
        assert clean[i].text.count("common") == 24
    assert "Quentin [email]" in clean[300].text
    assert all(clean[r[0]].text == r[1] for r in rows[6:200])
    assert pii.remove_personal_data(df.limit(0)).collect() == []


def test_disclosing_words_go_everywhere(spark):
    # Made-up people and numbers.
    rng = random.Random(8)
    filler = [f"common{chr(97 + i)}" for i in range(20)]
    say = lambda n=12: " ".join(rng.choices(filler, k=n))
    rows = [(i, f"{say()} Zebulon +1 555 010 0199 {say(40)} ZEBULON, {say()}" if i < 6 else say(), None, "x")
            for i in range(200)]
    rows += [(300, f"{say()} zebulon. {say()} Zebulons", None, "x")]
    clean = {r.doc_id: r.text for r in pii.remove_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(clean[i].count("[term]") == 2 and "zebulon" not in clean[i].lower() for i in range(6))
    assert clean[300] == rows[-1][1].replace("zebulon.", "[term].")
    assert all(clean[r[0]] == r[1] for r in rows[6:200])


def test_overlapping_spans(spark):
    df = spark.createDataFrame([("ab+12345cd",)], "text string").select(pii.without_spans(F.col("text"), F.expr(
        "array(named_struct('start', 2, 'end', 6, 'kind', 'a'), named_struct('start', 3, 'end', 5, 'kind', 'b'),"
        " named_struct('start', 5, 'end', 8, 'kind', 'c'))")).alias("t"))
    assert df.first().t == "ab[a][c]cd"
