"""Licence detection with ordered signature rules, in built-in functions only.

A text is reduced to its words. A rule has a label, a keyword and a pattern of
words; its pattern runs only on texts that hold the keyword. Where detections
overlap, one that lies inside a detection of a higher-ranking rule is dropped,
so that "GNU General Public License version 3" is not also reported as an
unversioned licence. Rules are ordered: the earlier ranks higher.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII other than digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that are reported wherever they stand, suppressed or not.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Versions of the GNU licences, by label.
GNU_KINDS = {"gpl": "1 2 3", "lgpl": "2 2.1 3", "agpl": "1 3"}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression over lower-case words separated by
    single spaces; ``keyword`` is a string that every match contains;
    ``confidence`` is how surely a match states the licence of the text."""
    label: str
    keyword: str
    pattern: str
    confidence: float


def _family(label: str, keyword: str, name: str, versions: str = "", confidence: float = 0.95) -> list[Rule]:
    """Rules for a licence's versions, then one for its bare name."""
    own = [Rule(f"{label}-{v}", keyword, f"{name}(?: license)?(?: version| v)? ?{v.replace('.', ' ')}", confidence)
           for v in sorted(versions.split(), reverse=True)]
    return [*own, Rule(label, keyword, name, confidence - 0.15)]


def _gnu(label: str, kind: str) -> list[Rule]:
    """Rules for a GNU licence: by version, with and without "or later"."""
    name = f"(?:gnu )?{kind}general public licen[sc]e"
    out = []
    for v in GNU_KINDS[label].split()[::-1]:
        words = v.replace(".", " ")
        said = rf"(?:{name}(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?{words}" \
               rf"|{label} ?v? ?{words})(?: 0)?"
        out += [Rule(f"{label}-{v}-or-later", v[0], rf"{said} or (?:at your option )?any later version", 0.99),
                Rule(f"{label}-{v}-or-later", "later", rf"{said} or later", 0.99),
                Rule(f"{label}-{v}-only", "only", rf"{said} only", 0.99),
                Rule(f"{label}-{v}", v[0], said, 0.95)]
    return [*out, Rule(label, "general public", name, 0.9), Rule(label, f"gnu {label}", f"gnu {label}", 0.8)]


def _creative_commons() -> list[Rule]:
    """Rules for each Creative Commons licence, by short and by long name."""
    parts = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
    out = []
    for kind in ("by nc sa", "by nc nd", "by nc", "by sa", "by nd", "by"):
        long = " ".join(["attribution", *(parts[p] for p in kind.split()[1:])])
        for v in ("4.0", "3.0", "2.5", "2.0", "1.0", ""):
            label = f"cc-{kind} {v}".strip().replace(" ", "-")
            end = f" {v.replace('.', ' ')}" if v else ""
            out += [Rule(label, f"cc {kind}", f"cc {kind}{end}", 0.98),
                    Rule(label, "attribution", f"(?:creative commons|cc) {long}"
                         + (f"(?: international| unported| generic)?(?: license)?{end}" if v else ""), 0.98)]
    return [*out, Rule("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.95),
            Rule("cc", "creative commons", "creative commons(?: licen[sc]e)?", 0.7)]


def _rules() -> list[Rule]:
    named = [
        ("apache", "apache", "apache(?: software)?(?: foundation)?(?: license)?", "1.0 1.1 2.0"),
        ("mpl", "mozilla public", "mozilla public license", "1.0 1.1 2.0"),
        ("epl", "eclipse public", "eclipse public license", "1.0 2.0"),
        ("cddl", "common development", "common development and distribution license", "1.0 1.1"),
        ("cpl", "common public", "common public license", "1.0"),
        ("eupl", "european union public", "european union public licen[sc]e", "1.0 1.1 1.2"),
        ("artistic", "artistic license", "artistic license", "1.0 2.0"),
        ("afl", "academic free", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
        ("osl", "open software license", "open software license", "1.0 1.1 2.0 2.1 3.0"),
        ("ofl", "open font license", "(?:sil )?open font license", "1.0 1.1"),
        ("bsl", "boost software", "boost software license", "1.0"),
        ("lppl", "project public license", "latex project public license", "1.0 1.1 1.2 1.3"),
        ("apsl", "apple public source", "apple public source license", "1.0 1.1 1.2 2.0"),
        ("odbl", "open database license", "open database license", "1.0"),
        ("odc-by", "open data commons attribution", "open data commons attribution license", "1.0"),
        ("pddl", "public domain dedication and", "public domain dedication and license", "1.0"),
        ("php", "php license", "php license", "3.0 3.01"),
        ("zpl", "zope public", "zope public license", "1.1 2.0 2.1"),
        ("ncsa", "university of illinois", "university of illinois ncsa open source license", ""),
        ("python", "python software foundation", "python software foundation license", "2.0"),
        ("cecill", "cecill", "cecill", "1.0 2.0 2.1"),
        ("ms-pl", "microsoft public license", "microsoft public license", ""),
        ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license", ""),
        ("busl", "business source license", "business source license", "1.0 1.1"),
        ("sspl", "server side public", "server side public license", "1"),
        ("elastic", "elastic license", "elastic license", "2.0"),
        ("unlicense", "unlicense", "(?:the )?unlicense", ""),
        ("zlib", "zlib", "zlib(?: libpng)? license", ""),
        ("isc", "isc license", "isc license", ""),
        ("wtfpl", "wtfpl", "wtfpl", ""),
    ]
    bsd = [Rule(f"bsd-{n}-clause", "bsd", f"bsd {n} clause|{n} clause bsd", 0.95) for n in range(4)]
    grants = [
        Rule("mit", "permission is hereby granted",
             "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.99),
        Rule("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software", 0.95),
        Rule("bsd", "redistribution and use",
             "redistribution and use in source and binary forms with or without modification are permitted", 0.97),
        Rule("mit", "mit license", "(?:the )?mit licen[sc]e", 0.95), Rule("mit", "mit", "licensed under (?:the )?mit", 0.95),
        Rule("bsd", "bsd", "bsd(?: style)? licen[sc]e", 0.85),
        Rule("public-domain", "public domain", "(?:released into|dedicated to|in) the public domain", 0.8),
        Rule("proprietary", "confidential", "proprietary and confidential|confidential and proprietary", 0.8),
        Rule("proprietary", "without", "may not be (?:copied|reproduced|distributed|used) without"
             "(?: prior| express| written)* (?:permission|consent)", 0.7),
        Rule("reserved", "rights reserved", "(?:all|some) rights reserved", 0.5),
        Rule("copyright", "copyright", "copyright(?: c)?(?: (?:19|20)[0-9][0-9])+", 0.3),
    ]
    gnu = [*_gnu("agpl", "affero "), *_gnu("lgpl", "(?:lesser|library) "), *_gnu("gpl", "")]
    return [*gnu, *_creative_commons(), *(r for x in named for r in _family(x[0], x[1], x[2], x[3])), *bsd, *grants]


RULES = _rules()


def words_of(text: Column) -> Column:
    """The words of a text in lower case, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR, " "))


def _count_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).cast("long")


def _any_keyword() -> str:
    """A pattern that finds a word at which some rule's match can begin or go
    on; grouped by first letter, so that most words fail on one comparison."""
    narrow = {"only", "later", "without"}  # too common; the licence's own name stands beside them
    keys = {r.keyword for r in RULES if len(r.keyword) > 1 and r.keyword not in narrow} | {*GNU_KINDS, "may not be"}
    letters = sorted({k[0] for k in keys})
    return "(?<![^ ])(?:" + "|".join(
        f"{x}(?:{'|'.join(sorted(k[1:] for k in keys if k[0] == x))})" for x in letters) + ")"


def _rule_array(rules: list[tuple[str, str, int]]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(f"(?<![^ ])(?:{p})(?![^ ])").alias("pattern"),
                              F.lit(i).alias("rule")) for k, p, i in rules])


def _matches(words: Column, rules: Column) -> Column:
    """(start, end, rule) for each match of the rules whose keyword the text
    holds. Words count from 0; ``end`` is negated. Marks are put before and
    after each match; the words that bear them give its place."""
    def of(rule: Column) -> Column:
        marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\u0001$0\u0002")), " ")

        def at(mark: str) -> Column:
            return F.filter(F.transform(marked, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), lambda i: i.isNotNull())

        return F.transform(F.arrays_zip(at("\u0001").alias("s"), at("\u0002").alias("e")),
                           lambda x: F.struct(x["s"].alias("start"), (-x["e"]).alias("end"), rule["rule"].alias("rule")))

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), of))


def _outermost(found: Column) -> Column:
    """Of matches sorted by start, then by latest end, then by rank: those that
    no match of an equal or higher rank contains. ``end`` is held negated, so
    that plain sorting gives this order."""
    kind = "array<struct<start:int,end:int,rule:int>>"

    def step(acc: Column, x: Column) -> Column:
        inside = F.exists(acc["open"], lambda o: (o["end"] <= x["end"]) & (o["rule"] <= x["rule"]))
        still = F.filter(acc["open"], lambda o: (-o["end"] >= x["start"])
                         & ~((o["end"] >= x["end"]) & (o["rule"] >= x["rule"])))
        return F.when(inside, acc).otherwise(F.struct(
            F.concat(acc["kept"], F.array(x)).alias("kept"), F.concat(still, F.array(x)).alias("open")))

    start = F.struct(F.array().cast(kind).alias("kept"), F.array().cast(kind).alias("open"))
    return F.aggregate(F.array_sort(found), start, step)["kept"]


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``detections``.

    ``phrases`` holds (start, end, label) for every place of a phrase of
    ``PHRASES``; ``detections`` holds (start, end, label, confidence) for the
    rules' matches that no better one contains. Both count words from 0, the
    end included, and are empty for null and empty texts. Words are runs of
    digits, letters and all characters outside ASCII. Columns of ``docs`` that
    have one of these names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "phrases", "detections")]
    words = F.col("__words")
    span = "array<struct<start:int,end:int,rule:int>>"
    none = F.array().cast(span)
    labels = F.array(*[F.lit(x) for x in [*(r.label for r in RULES), *PHRASES]])
    confidence = F.array(*[F.lit(r.confidence) for r in RULES])
    phrases = F.when(
        reduce(lambda a, b: a | b, [F.contains(words, F.lit(p)) for p in PHRASES.values()]),
        _matches(words, _rule_array([(p, p, len(RULES) + i) for i, p in enumerate(PHRASES.values())]))).otherwise(none)
    found = F.when(
        words.rlike(_any_keyword()),
        _outermost(_matches(words, _rule_array([(r.keyword, r.pattern, i) for i, r in enumerate(RULES)])))).otherwise(none)
    return (docs.select(*keep, words_of(F.col(text_col)).alias("__words"))
            .withColumns({"n_words": _count_words(words), "__phrases": phrases, "__found": found})
            .select(*keep, "n_words",
                    F.transform("__phrases", lambda x: F.struct(
                        x["start"].cast("long").alias("start"), (-x["end"]).cast("long").alias("end"),
                        F.get(labels, x["rule"]).alias("label"))).alias("phrases"),
                    F.transform("__found", lambda x: F.struct(
                        x["start"].cast("long").alias("start"), (-x["end"]).cast("long").alias("end"),
                        F.get(labels, x["rule"]).alias("label"), F.get(confidence, x["rule"]).alias("confidence")))
                    .alias("detections")))


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of words, the places of the phrases,
    the labels found and how surely the text states a licence (0 to 1)."""
    found = scan_licenses(docs.select(id_col, text_col), text_col)
    starts = F.transform("phrases", lambda x: x["start"])
    base = F.array_distinct(F.transform("phrases", lambda x: x["label"]))
    every = F.array_distinct(F.concat(base, F.transform("detections", lambda x: x["label"])))
    least = F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)
    return found.select(
        id_col, "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce(F.greatest(least, F.array_max(F.transform("detections", lambda x: x["confidence"]))), least).alias("score"))
