"""Fingerprints and spelling variants, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immunotally.llm import fingerprint as fp
from immunotally.llm import spelling


def test_fingerprints_add_up(spark):
    rng = random.Random(1)
    lines = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(30)) for _ in range(9)]
    texts = {"whole": lines, "turned": lines[::-1], "start": lines[:6], "end": lines[6:], "twice": [*lines, lines[0]], "other": [x + "z" for x in lines]}
    row = spark.createDataFrame([{k: "\n".join(v) for k, v in texts.items()}]).select(
        *[fp.fingerprint(k).alias(k) for k in texts], fp.fingerprint(F.lit(lines[0])).alias("line"))
    got = row.select(*texts, fp.add("start", "end").alias("sum"), fp.subtract("twice", "line").alias("less"),
                     fp.likeness("whole", "start").alias("near"), fp.likeness("whole", "turned").alias("same")).first()
    assert got["whole"] == got["turned"] == got["sum"] == got["less"] and got["same"] == 1.0
    assert len({tuple(got[k]) for k in ("whole", "start", "end", "twice", "other")}) == 5
    assert 0.6 < got["near"] < 0.95


def test_fingerprints_show_what_texts_share(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for share in (0, 50, 80, 100):
        for _ in range(20):
            a, b = ([rng.choice(words) for _ in range(300)] for _ in "ab")
            rows.append((share, " ".join(a), " ".join(a[:3 * share] + b[3 * share:])))
    near = fp.likeness(fp.fingerprint("a"), fp.fingerprint("b"))
    got = {r.share: r.near for r in spark.createDataFrame(rows, "share int, a string, b string").groupBy("share").agg(F.avg(near).alias("near")).collect()}
    assert got[100] == 1.0 and got[0] < 0.12 and abs(got[50] - 0.5) < 0.1 and abs(got[80] - 0.8) < 0.1


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "\n", " ", "é" * 50_000, "a", "a\r\n\x00b", "A"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(fp.as_text(fp.fingerprint("text"))).collect()]
    assert got[0] == got[1] and len(set(got)) == len(texts) - 1 and all(re.fullmatch("[0-9a-f]{1152}", x) for x in got)


def _variants(texts, least_letters, least_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_letters}
    letters = {c for w in counts for c in w}
    near, form = {}, {}
    for w in counts:
        changed = {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in letters for k in (0, 1)} | {w[:i] + w[i + 1:] for i in range(len(w))}
        near[w] = changed & counts.keys() - {w}
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("least_letters, least_count, ratio", [(5, 3, 2), (1, 1, 3)])
def test_variants_match_brute_force(spark, least_letters, least_count, ratio):
    rng = random.Random(ratio)
    texts = [" ".join("".join(rng.choice("aabÉéz") for _ in range(rng.randrange(1, 8))) for _ in range(300)) for _ in range(25)]
    texts += [None, "", "12 _", "don't DON'T", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling.group_variants(docs, least_letters=least_letters, least_count=least_count, ratio=ratio).collect()
    assert sorted(map(tuple, got)) == _variants(texts, least_letters, least_count, ratio)


def test_chains_of_variants_and_very_long_words(spark):
    counts = {"abcdefgh"[:n] + "x" * 4: 3 ** (9 - n) for n in range(2, 9)} | {"é" * 20_000: 3, "é" * 19_999: 6}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    got = {r.word: (r.form, r.root) for r in spelling.group_variants(docs, least_count=1).collect()}
    assert got["abcdefghxxxx"] == ("abcdefgxxxx", "abxxxx") and got["abxxxx"] == (None, "abxxxx")
    assert got["é" * 20_000] == ("é" * 19_999, "é" * 19_999)
    assert spelling.group_variants(docs.where("false")).count() == 0
