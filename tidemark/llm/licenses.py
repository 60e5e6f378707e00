"""Licence statements in texts, found by ordered signature rules.

A rule is a regular expression for one form in which one licence is named, or for
a sentence of the licence itself.  A
rule is tried only on texts that contain single words which all its matches have.  More specific forms come
first: a detection that lies inside another one of equal or higher priority is
dropped, so "GNU Lesser General Public License" is no statement of the GPL.

Besides, fixed phrases are counted wherever their words stand in a row; they
give broad labels.  Everything runs as DataFrame operations, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.matches import let, match_spans

#: Licences: label, keywords in lower case (one of them must occur), and how their names are written.
_V = r"(?:,?\s*(?:version|v\.?)\s*|\s+|-)"
LICENSES = [
    ("apache-1.1", "apache", rf"apache(?:\s+software)?(?:\s+licen[sc]e)?{_V}1\.1"),
    ("apache-2.0", "apache", rf"apache(?:\s+software)?(?:\s+licen[sc]e)?{_V}2(?:\.0)?"),
    ("mit", "mit", r"mit(?:\s*/\s*x11|\s+\(expat\))?"),
    ("mit-0", "mit", r"mit(?:-0|\s+no\s+attribution)"),
    ("bsd-2-clause", "bsd", r"(?:bsd[\s-]+2[\s-]+clause|2[\s-]+clause\s+bsd|simplified\s+bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd[\s-]+3[\s-]+clause|3[\s-]+clause\s+bsd|(?:new|modified|revised)\s+bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd[\s-]+4[\s-]+clause|4[\s-]+clause\s+bsd|original\s+bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|bsd\s+zero[\s-]+clause|zero[\s-]+clause\s+bsd)"),
    ("gpl-1.0", "general|gpl", rf"(?:gnu\s+)?(?:general\s+public\s+licen[sc]e|gpl){_V}1(?:\.0)?"),
    ("gpl-2.0", "general|gpl", rf"(?:gnu\s+)?(?:general\s+public\s+licen[sc]e|gpl){_V}2(?:\.0)?"),
    ("gpl-3.0", "general|gpl", rf"(?:gnu\s+)?(?:general\s+public\s+licen[sc]e|gpl){_V}3(?:\.0)?"),
    ("lgpl-2.0", "library|lgpl", rf"(?:gnu\s+)?(?:library\s+general\s+public\s+licen[sc]e|lgpl){_V}2(?:\.0)?"),
    ("lgpl-2.1", "lesser|lgpl", rf"(?:gnu\s+)?(?:lesser\s+general\s+public\s+licen[sc]e|lgpl){_V}2\.1"),
    ("lgpl-3.0", "lesser|lgpl", rf"(?:gnu\s+)?(?:lesser\s+general\s+public\s+licen[sc]e|lgpl){_V}3(?:\.0)?"),
    ("agpl-3.0", "affero|agpl", rf"(?:gnu\s+)?(?:affero\s+general\s+public\s+licen[sc]e|agpl){_V}3(?:\.0)?"),
    ("gfdl-1.2", "documentation|gfdl", rf"(?:gnu\s+free\s+documentation\s+licen[sc]e|gfdl){_V}1\.2"),
    ("gfdl-1.3", "documentation|gfdl", rf"(?:gnu\s+free\s+documentation\s+licen[sc]e|gfdl){_V}1\.3"),
    ("mpl-1.1", "mozilla|mpl", rf"(?:mozilla\s+public\s+licen[sc]e|mpl){_V}1\.1"),
    ("mpl-2.0", "mozilla|mpl", rf"(?:mozilla\s+public\s+licen[sc]e|mpl){_V}2(?:\.0)?"),
    ("epl-1.0", "eclipse|epl", rf"(?:eclipse\s+public\s+licen[sc]e|epl){_V}1(?:\.0)?"),
    ("epl-2.0", "eclipse|epl", rf"(?:eclipse\s+public\s+licen[sc]e|epl){_V}2(?:\.0)?"),
    ("eupl-1.2", "european|eupl", rf"(?:european\s+union\s+public\s+licen[sc]e|eupl){_V}1\.2"),
    ("cddl-1.0", "development|cddl", rf"(?:common\s+development\s+and\s+distribution\s+licen[sc]e|cddl){_V}1(?:\.0)?"),
    ("cddl-1.1", "development|cddl", rf"(?:common\s+development\s+and\s+distribution\s+licen[sc]e|cddl){_V}1\.1"),
    ("cpl-1.0", "common", rf"common\s+public\s+licen[sc]e{_V}1(?:\.0)?"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?:\s*/\s*libpng)?"),
    ("boost-1.0", "boost", rf"boost\s+software\s+licen[sc]e(?:{_V}1(?:\.0)?)?"),
    ("unlicense", "unlicen", r"(?:the\s+)?unlicen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-1.0", "artistic", rf"artistic\s+licen[sc]e{_V}1(?:\.0)?"),
    ("artistic-2.0", "artistic", rf"artistic\s+licen[sc]e{_V}2(?:\.0)?"),
    ("python-2.0", "python", rf"(?:python\s+software\s+foundation|psf)\s+licen[sc]e(?:{_V}2(?:\.0)?)?"),
    ("php-3.01", "php", rf"php\s+licen[sc]e{_V}3\.01"),
    ("ofl-1.1", "font|ofl", rf"(?:sil\s+open\s+font\s+licen[sc]e|ofl){_V}1\.1"),
    ("ms-pl", "microsoft|ms-pl", r"(?:microsoft\s+public\s+licen[sc]e|ms-pl)"),
    ("odbl-1.0", "data|odbl", rf"(?:open\s+data(?:base)?\s+(?:commons\s+open\s+database\s+)?licen[sc]e|odbl)(?:{_V}1(?:\.0)?)?"),
    ("cc0-1.0", "cc0", r"cc0(?:[\s-]+1\.0)?(?:\s+universal)?"),
]
#: Creative Commons licences: the elements and the words that stand for them.
_CC = {"by": r"attribution", "by-sa": r"attribution[\s-]+sharealike", "by-nd": r"attribution[\s-]+noderiv(?:ative)?s",
       "by-nc": r"attribution[\s-]+noncommercial", "by-nc-sa": r"attribution[\s-]+noncommercial[\s-]+sharealike",
       "by-nc-nd": r"attribution[\s-]+noncommercial[\s-]+noderiv(?:ative)?s"}
LICENSES += [(f"cc-{kind}-{v}", "cc|creative", rf"(?:cc[\s-]+{kind}|creative\s+commons\s+{words})[\s-]+{v}".replace(".", r"\."))
             for kind, words in _CC.items() for v in ("3.0", "4.0")]

#: Forms of a statement, the most specific first: how it reads around a name,
#: its weight as evidence, and words in lower case (one of them must occur).
FORMS = [
    (r"spdx-licen[sc]e-identifier:\s*{name}(?:-or-later|-only|\+)?", 1.0, "spdx"),
    (r"(?:licen[sc]ed|released|distributed|published|available|redistribut\w+)\s+(?:\w+\s+){{0,4}}?under\s+"
     r"(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+)?{name}(?:\s+licen[sc]e)?", 0.95,
     "licensed|licenced|released|distributed|published|available|redistribut"),
    (r"(?:subject\s+to|governed\s+by|covered\s+by)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?{name}(?:\s+licen[sc]e)?", 0.9,
     "subject|governed|covered"),
    (r"licen[sc]e\s*[:=]\s*[\"']?{name}", 0.85, "license|licence"),
    (r"{name}\s+licen[sc]e(?:\s+agreement)?", 0.8, "license|licence"),
]
#: Sentences of the licences themselves: label, a keyword, the words in a row, and what must follow or not.
_BSD = "redistribution and use in source and binary forms"
_ENDORSE, _ADVERTISE, _SECONDARY = (rf"(?s:.{{0,4000}}?{words})" for words in (
    r"endorse\s+or\s+promote", r"advertising\s+materials", r"secondary\s+licen[sc]e"))
_ISC = r"permission to use copy modify and(?:\W+or)? distribute this software for any purpose with or without fee is hereby granted"
_EPL = "the accompanying program is provided under the terms of this eclipse public license"
SIGNATURES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("mit-0", "furnished", "to whom the software is furnished to do so the software is provided as is", ""),
    ("bsd-2-clause", "redistribution", _BSD, f"(?!{_ENDORSE})(?!{_ADVERTISE})"),
    ("bsd-3-clause", "redistribution", _BSD, f"(?={_ENDORSE})(?!{_ADVERTISE})"),
    ("bsd-4-clause", "redistribution", _BSD, f"(?={_ADVERTISE})"),
    ("isc", "hereby", _ISC, r"(?=\W+provided)"),
    ("0bsd", "hereby", _ISC, r"(?!\W+provided)"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", ""),
    ("gpl-2.0", "guarantee", "the gnu general public license is intended to guarantee your freedom to share and change free software", ""),
    ("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works", ""),
    ("agpl-3.0", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works", ""),
    ("lgpl-2.1", "designated", "the lesser general public license applies to some specially designated software packages", ""),
    ("lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3", ""),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0", ""),
    ("epl-1.0", "accompanying", _EPL, f"(?!{_SECONDARY})"),
    ("epl-2.0", "accompanying", _EPL, f"(?={_SECONDARY})"),
    ("zlib", "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", ""),
    ("boost-1.0", "accompanying", "obtaining a copy of the software and accompanying documentation covered by this license", ""),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", ""),
    ("wtfpl", "fuck", "you just do what the fuck you want to", ""),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed", ""),
    ("ofl-1.1", "stimulate", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects", ""),
    ("cc0-1.0", "jurisdictions", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights", ""),
]
#: Phrases that count wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Word characters are ASCII letters and digits, and all that isn't ASCII.
_IN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_OUT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = _IN + "++"


def rules() -> list[tuple[str, list[str], list[tuple[str, int, float, list[str]]]]]:
    """Rules by licence: label, keywords, and (pattern, priority, weight, words) for each form; 0 is the highest priority."""
    return [(label, keywords.split("|"), [
        (rf"(?i)(?<!{_IN}){form.format(name=name)}(?!{_IN}|\.[0-9])", priority, weight, words.split("|"))
        for priority, (form, weight, words) in enumerate(FORMS)]) for label, keywords, name in LICENSES] + [
        (label, [keyword], [(rf"(?i)(?<!{_IN}){(_OUT + '++').join(words.split())}(?!{_IN}){then}", 0, 0.95, [keyword])])
        for label, keyword, words, then in SIGNATURES]


def statements(text: Column) -> Column:
    """Licence statements in a text: structs (start, end, label, priority, weight) in order.

    A rule is tried only if a keyword of the licence and a word of the form occur.
    """
    table = F.array(*(F.struct(
        F.lit(label).alias("label"), F.lit(keywords).alias("keywords"),
        F.array(*(F.struct(F.lit(p).alias("pattern"), F.lit(n).alias("priority"), F.lit(w).alias("weight"),
                             F.lit(words).alias("words")) for p, n, w, words in forms)).alias("forms")) for label, keywords, forms in rules()))
    covers = lambda o, m: (o.start <= m.start) & (o.end >= m.end) & (o.priority <= m.priority) & (
        (o.end - o.start > m.end - m.start) | (o.priority < m.priority))
    occurs = lambda small, words: F.exists(words, lambda k: F.contains(small, k))
    detect = lambda whole, small: lambda r: F.flatten(F.transform(F.filter(
        r.forms, lambda f: occurs(small, f.words)), lambda f: F.transform(
        match_spans(whole, f.pattern), lambda m: F.struct(
            m.start.alias("start"), m.end.alias("end"), r.label.alias("label"),
            f.priority.alias("priority"), f.weight.alias("weight")))))
    tried = lambda small: F.filter(table, lambda r: occurs(small, r.keywords))
    kept = lambda found: F.sort_array(F.filter(found, lambda m: ~F.exists(found, lambda o: covers(o, m))))
    return let(text, lambda whole: let(let(F.lower(whole), lambda small: F.flatten(
        F.transform(tried(small), detect(whole, small)))), kept))


def phrase_places(text: Column, phrase: str) -> Column:
    """Numbers of words between the places of a phrase (one more than there are places)."""
    words = phrase.split()
    pattern = rf"(?i)(?<!{_IN}){(_OUT + '++').join(words)}(?!{_IN})"
    return F.transform(F.split(text, pattern, -1), lambda part: F.regexp_count(part, F.lit(WORD)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements and phrases in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty.  Every row is treated for itself, so repeated rows and rows
    without a ``doc_id`` are kept.  Returns ``doc_id``, ``n_words``, ``n_base``
    (places of the phrases), ``first_word`` and ``last_word`` (where the first
    and last of them start, in words from 0; null without any), ``base_labels``,
    ``statements`` and ``score`` (the weight of the strongest statement, 0.5 if
    there are only phrases, else 0).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                       F.col("text").rlike("(?i)licen[sc]").alias("licensed"), "text")
    rows = rows.select("doc_id", "n_words", *(
        F.when(F.col("licensed"), phrase_places(F.col("text"), p)).alias(label) for p, label in PHRASES.items()),
        statements(F.col("text")).alias("statements"))
    places = {label: F.coalesce(F.size(F.col(label)) - 1, F.lit(0)) for label in PHRASES.values()}
    first = [F.when(places[label] > 0, F.element_at(label, 1)) for label in PHRASES.values()]
    last = [F.when(places[label] > 0, F.col("n_words") - F.element_at(label, -1) - len(phrase.split()))
            for phrase, label in PHRASES.items()]
    n_base = sum(places.values())
    return rows.select(
        "doc_id", "n_words", n_base.cast("long").alias("n_base"), F.least(*first).cast("long").alias("first_word")
        if len(first) > 1 else first[0], F.greatest(*last).cast("long").alias("last_word"),
        F.sort_array(F.array_compact(F.array(*(F.when(places[label] > 0, F.lit(label)) for label in places)))).alias("base_labels"),
        "statements", F.coalesce(F.array_max(F.transform("statements", lambda s: s.weight)),
                                 F.when(n_base > 0, 0.5).otherwise(0.0)).alias("score"))
