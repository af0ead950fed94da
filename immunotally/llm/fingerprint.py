"""Fingerprints of texts that can be added and subtracted.

Each paragraph gives a wide vector of numbers, and a text's fingerprint is the
sum of its paragraphs' vectors, modulo 2 ** 32. The order of paragraphs does not
matter, and a fingerprint follows an insertion or deletion without the rest of
the text. A vector has two parts:

* the 16 words of the paragraph's SHA-512, which tell different texts apart;
* how many of the paragraph's pairs of neighbouring words fall on each of 128
  lanes, which shows how much two texts have in common.

Everything here is a column expression of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers that tell texts apart, and lanes that show likeness.
DIGEST_WORDS, LANES = 16, 128
MODULUS = 1 << 32
#: A word with the next one on its line; the last one stands alone.
_PAIR = r"(?=(\S++[^\S\n]*+\S*+))\S++"


def _with(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest_sums(text: Column) -> Column:
    def add(sums: Column, digest: Column) -> Column:
        words = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(DIGEST_WORDS)]
        return F.array(*[(sums[i] + word) % MODULUS for i, word in enumerate(words)])

    digests = F.transform(F.split(text, "\n"), lambda paragraph: F.sha2(paragraph, 512))
    return F.aggregate(digests, F.array(*[F.lit(0).cast("long")] * DIGEST_WORDS), add)


def _lane_counts(text: Column) -> Column:
    # one character per pair stands for its lane; what is missing without a character is how often it occurs
    pairs = F.regexp_extract_all(text, F.lit(_PAIR), F.lit(1))
    lanes = F.array_join(F.transform(pairs, lambda pair: F.char(F.pmod(F.xxhash64(pair), F.lit(LANES)))), "")
    return _with(lanes, lambda s: F.array(*[
        (F.octet_length(s) - F.octet_length(F.replace(s, F.lit(chr(i))))).cast("long") for i in range(LANES)]))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text as an array of ``DIGEST_WORDS + LANES`` numbers
    below 2 ** 32. Null counts as the empty text, which is one empty paragraph."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(_digest_sums(text), _lane_counts(text))


def add(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of two texts' paragraphs taken together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def subtract(a: str | Column, b: str | Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def as_text(a: str | Column) -> Column:
    """The fingerprint in hexadecimal digits, eight for each number."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """How much two texts have in common, from 0 to 1: about the share of word
    pairs that both hold. 1 for equal fingerprints. Unrelated texts get less
    than 0.2, nearly always; texts of a few words are judged coarsely."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def centred(x: Column) -> Column:
        lanes = F.slice(x, DIGEST_WORDS + 1, LANES)
        return _with(lanes, lambda n: _with(_total(n) / LANES, lambda mean: F.transform(n, lambda v: v - mean)))

    both = F.zip_with(centred(a), centred(b), lambda x, y: F.struct((x * y).alias("shared"), ((x * x + y * y) / 2).alias("own")))
    share = _with(both, lambda p: F.try_divide(_total(p["shared"]), _total(p["own"])))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
