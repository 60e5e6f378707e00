"""Find and remove personal data, and the words that give it away.

Contact and payment data are found by their form.  Words near them can disclose
them as well: a name that stands by one phone number in several texts, and
nowhere else, is as good as the number, wherever it stands.  How much a word tells about a value is
measured over the corpus: the information that they share (pointwise mutual
information) as a fraction of all the information in the value.  Words at or
above a threshold are marked too, in all their places.

Everything runs as DataFrame operations.  Offsets count code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.matches import match_spans
from tidemark.llm.packed import keyed_texts

#: Kinds of personal data in the order in which they are listed, by form.  A
#: match begins at the start of a run of its first characters or where the last
#: match ended; saying so keeps the search linear in long runs.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a search to be worthwhile, where that is quicker to tell.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "phone": r"\+[0-9]"}
#: Characters around a value in which words can disclose it, and words taken on each side.
NEAR = 60
NEAR_WORDS = 4
WORD = r"[\p{L}\p{M}]{3,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.reverse(F.filter(F.split(_digits(value), ""), lambda d: d != ""))
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _kind_spans(text: Column, number: int, kind: str) -> Column:
    found = F.filter(match_spans(text, F.lit(KINDS[kind]), HINTS.get(kind)), lambda m: _valid(kind, m.value))
    return F.transform(found, lambda m: F.struct(
        m.start.alias("start"), F.lit(number).alias("kind_no"), m.end.alias("end"),
        F.lit(kind).alias("kind"), F.lower(m.value).alias("value"),
        F.substring(text, F.greatest(m.start - NEAR, F.lit(0)) + 1, F.least(m.start, F.lit(NEAR))).alias("before"),
        F.substring(text, m.end + 1, F.lit(NEAR)).alias("after")))


def personal_spans(text: Column) -> Column:
    """Contact and payment data in a text, by start and kind, with the text around it."""
    return F.sort_array(F.concat(*(_kind_spans(text, n, kind) for n, kind in enumerate(KINDS))))


def _near_words(personal: DataFrame) -> DataFrame:
    """The words close to each value, one row for each place of a word."""
    value = personal.select("doc_id", "tag", F.explode("spans").alias("s")).select("doc_id", "tag", "s.*")
    # A word at the far edge of the cut may be the rest of a longer one.
    before = F.filter(match_spans(F.col("before"), F.lit(WORD)),
                      lambda m: (m.start > 0) | (F.col("start") <= NEAR))
    after = F.filter(match_spans(F.col("after"), F.lit(WORD)), lambda m: m.end < NEAR)
    before = F.slice(F.reverse(before), 1, NEAR_WORDS)
    return value.select(
        "doc_id", "value", F.xxhash64("before", "after").alias("around"),
        F.explode(F.transform(F.concat(before, F.slice(after, 1, NEAR_WORDS)), lambda m: F.lower(m.value))).alias("term"))


def disclosing_words(texts: DataFrame, personal: DataFrame, threshold: float) -> DataFrame:
    """All places of words that disclose a value, also where the value itself is missing.

    A word counts only if it stands by the value in two or more different
    surroundings, so copies of one text are no evidence.
    """
    near = _near_words(personal)
    pairs = near.groupBy("value", "term").agg(
        F.countDistinct("doc_id").alias("together"), F.countDistinct("around").alias("settings")
    ).where("settings > 1")
    values = (personal.select("doc_id", F.explode("spans.value").alias("value"))
              .groupBy("value").agg(F.countDistinct("doc_id").alias("with_value")))
    words = texts.select("doc_id", "tag", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("with_term"))
    docs = personal.count()
    # Information shared by word and value, over the information in the value.
    shared = F.log(F.col("together") * F.lit(float(docs)) / (F.col("with_value") * F.col("with_term")))
    telling = (pairs.join(values, "value").join(terms, "term").where(F.col("with_value") < docs)
               .where(shared >= threshold * F.log(F.lit(float(docs)) / F.col("with_value")))
               .select("term").distinct())
    # These terms are few beside all words, which therefore stay where they are.
    found = words.join(F.broadcast(telling), "term").groupBy("doc_id", "tag").agg(
        F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    letter = r"[\p{L}\p{M}]"
    pattern = F.concat(F.lit(rf"(?iu)(?<!{letter})(?:"), F.col("terms"), F.lit(rf")(?!{letter})"))
    return (texts.join(found, ["doc_id", "tag"])
            .select("doc_id", "tag", F.explode(match_spans(F.col("text"), pattern)).alias("m"))
            .select("doc_id", "tag", "m.start", "m.end").distinct())


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Personal data, and words that disclose it, in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows
    without a ``doc_id`` are left out, repeated rows are kept, and a null text
    is empty.  ``threshold`` is the share of a value's information that a word
    may carry.  Returns ``doc_id``, ``tag`` (a hash of the text) and ``spans``,
    structs (start, kind_no, end, kind) in order; the kind of words is ``term``.
    """
    texts = keyed_texts(docs)
    personal = stored(texts.select("doc_id", "tag", personal_spans(F.col("text")).alias("spans")),
                      "personal-data")
    words = disclosing_words(texts, personal, threshold).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind_no"), "end",
                                F.lit("term").alias("kind"))).alias("words"))
    base = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.kind_no.alias("kind_no"),
                                                   s.end.alias("end"), s.kind.alias("kind")))
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s.start < w.end) & (w.start < s.end)))
    return personal.join(words, ["doc_id", "tag"], "left").select(
        "doc_id", "tag", F.when(F.col("words").isNull(), base).otherwise(
            F.sort_array(F.concat(base, apart))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start,
        lambda s, x: F.when(x.end <= s.at, s).otherwise(F.struct(
            x.end.alias("at"), F.concat(s.out, F.substring(text, s.at + 1, F.greatest(x.start - s.at, F.lit(0))),
                                        F.lit("["), x.kind, F.lit("]")).alias("out"))),
        lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))).otherwise(text)


def remove_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by their kind.

    All columns are kept.  Rows without a ``doc_id`` are left out.
    """
    found = find_personal_data(docs, threshold).dropDuplicates(["doc_id", "tag"]).select(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), F.col("spans").alias("_spans"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    joined = docs.join(found, (F.col("doc_id") == F.col("_id")) & (F.hash(text) == F.col("_tag")))
    return joined.select(*(
        F.when(F.size("_spans") > 0, without_spans(F.col("text"), F.col("_spans"))).otherwise(
            F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns))
