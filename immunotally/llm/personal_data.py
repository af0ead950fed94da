"""Search for personal data: by format, and by the words that introduce it.

Formats find e-mail addresses, IP addresses, payment cards and phone numbers.
Other identifiers (keys, tokens, account and customer numbers) have no fixed
format, but stand in recurring contexts such as ``token = "`` or ``customer
number``. These contexts are learned from the corpus itself:

1. Identifiers of known kinds, long random-looking strings, and numbers after a
   word such as "number" or "id" are the seeds.
2. The last word before each identifier-like string is a pattern, and so are the
   last two, each with the signs up to the string.
3. Patterns and strings form a graph. A pattern is as good as the strings it
   introduces, a string as good as its best pattern; a few rounds of this
   settle both. Each distinct string counts once for a pattern, however often
   copies of a document repeat it.
4. Patterns with a high score mark every identifier-like string after them, in
   a second pass over the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunotally.workspace import scratch_folder

#: Kinds with a format, in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone")
#: The kind of the spans that contexts find.
CONTEXT_KIND = "id"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[^0-9]")
#: An identifier-like string: six or more letters, digits, _ or -, one a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,}+")
_RANDOM = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{20,}")
_NUMBER = re.compile(r"[A-Za-z]{0,3}[0-9]{5,}")
#: Words that name the number after them.
_NAMING = frozenset("""number no nr num id key token code account passport licence license nummer konto numéro compte
    passeport número cuenta pasaporte""".split())
#: What introduces a string: the last word or two and the signs up to the string.
_BEFORE = re.compile(r"(?:(?<![^\W\d_])([^\W\d_]{2,20})[ _-])?([^\W\d_]{2,20})([\"']?[ ]?[.:=#]{0,2}[ ]?[\"']?)$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def formatted_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the identifiers with a format, in code points, by
    start and then by kind. Spans of one kind don't overlap."""
    out = [(s, e, "email") for s, e in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        for m in _IP.finditer(text) if text.count(".") > 2 else ():
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) < 4 and int(p) < 256 for p in parts):
                out.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = _DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((*m.span(), "card"))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_DIGIT.sub("", m[0])) <= 15:
                out.append((*m.span(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


class _Places:
    """Finds out whether a stretch of text lies in one of many spans, or touches one."""

    def __init__(self, spans: list[tuple[int, int, str]]) -> None:
        self.starts = [s for s, _, _ in spans]
        #: How far the spans up to each one reach.
        self.reach = list(accumulate((e for _, e, _ in spans), max))

    def hold(self, start: int, end: int) -> bool:
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before - 1] >= end

    def touch(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def _candidates(text: str, known: _Places) -> Iterator[tuple[int, int, str, str, bool]]:
    """Identifier-like strings with each pattern that stands before them, and
    whether they are seeds."""
    for m in _CANDIDATE.finditer(text) if re.search("[0-9]", text) else ():
        before = _BEFORE.search(text[max(0, m.start() - 50):m.start()])
        if before and before[3]:
            first, last, signs = (before[1] or "").lower(), before[2].lower(), before[3].replace(" ", "")
            # cards and phone numbers stand in running text too, and prove nothing about plain words before them
            seed = bool(_RANDOM.fullmatch(m[0])) or last in _NAMING and bool(_NUMBER.fullmatch(m[0])) \
                or bool(signs.strip(".")) and known.hold(*m.span())
            yield m.start(), m.end(), last + signs, m[0], seed
            if first:
                yield m.start(), m.end(), f"{first} {last}{signs}", m[0], seed


def _score_patterns(found: DataFrame, rounds: int, least: float) -> DataFrame:
    """The patterns whose score reaches ``least``."""
    edges = found.groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("sure"))
    values = edges.groupBy("value").agg(F.max("sure").alias("score"))
    for _ in range(rounds):
        # two unknown strings are added to each pattern, so that few examples prove little
        patterns = edges.join(values, "value").groupBy("pattern").agg((F.sum("score") / (F.count("*") + 2)).alias("good"))
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("sure"), F.max("good")).alias("score"))
    return patterns.where(F.col("good") >= least).select("pattern")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       least: float = 0.6) -> DataFrame:
    """(id, spans, text_sha256) for each document; ``spans`` is an array of
    (start, end, kind), sorted by start, then by kind, in code points with the
    end excluded. The digest of the text tells rows apart that share an id.

    Null and empty texts have no spans. Ids may be null and may repeat. Other
    columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {c[2:] for text in batch["text"] if text for c in _candidates(text, _Places(formatted_spans(text)))}
            yield pd.DataFrame(list(rows), columns=["pattern", "value", "seed"])

    path = scratch_folder(docs.sparkSession, "personal-data")
    (docs.select(F.col(text_col).alias("text")).mapInPandas(scan, "pattern string, value string, seed boolean")
     .write.parquet(path))
    good = _score_patterns(docs.sparkSession.read.parquet(path), rounds, least)
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(r.pattern for r in good.toLocalIterator()))

    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([_spans(text or "", shared.value) for text in texts], dtype=object)

    # marked so, the search runs once a row, however often its result is used
    return docs.select(id_col, spans.asNondeterministic()(text_col).alias("spans"), F.sha2(text_col, 256).alias("text_sha256"))


def _spans(text: str, patterns: frozenset[str]) -> list[dict[str, int | str]]:
    """The spans with a format, and those that ``patterns`` introduce elsewhere."""
    known = formatted_spans(text)
    places = _Places(known)
    more = {(start, end, CONTEXT_KIND) for start, end, pattern, _, _ in _candidates(text, places)
            if pattern in patterns and not places.touch(start, end)}
    order = (*KINDS, CONTEXT_KIND)
    return [{"start": s, "end": e, "kind": k} for s, e, k in sorted([*known, *more], key=lambda x: (x[0], order.index(x[2]), x[1]))]


def personal_data_report(spans: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: the number of spans of each kind with a format, a digest
    of these spans, and all spans as text (``kind:start:end``, by commas)."""
    def listed(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != CONTEXT_KIND)
    return spans.select(
        id_col, *[number(k) for k in KINDS],
        F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redact(docs: DataFrame, spans: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data, as ``find_personal_data``
    gives them, replaced by its kind, such as ``<email>``. Overlapping spans are replaced as one. A column ``n_chars``
    is brought up to date. Other rows and columns stay as they are."""
    @F.pandas_udf("string")
    def replaced(text: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, spans_ in zip(text, found):
            parts, done = [], 0
            for s in spans_ if t is not None and spans_ is not None else ():
                if s["start"] >= done:
                    parts += [t[done:s["start"]], f"<{s['kind']}>"]
                done = max(done, s["end"])
            out.append("".join([*parts, t[done:]]) if parts else t)
        return pd.Series(out, dtype=object)

    with_any = (spans.where(F.size("spans") > 0).dropDuplicates([id_col, "text_sha256"])
                .select(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha256"), F.col("spans").alias("__spans")))
    joined = docs.join(with_any, F.col(id_col).eqNullSafe(F.col("__id")) & (F.sha2(text_col, 256) == F.col("__sha256")), "left")
    text = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(replaced(text_col, "__spans"))
    out = joined.withColumn(text_col, text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length(text_col).cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns)
