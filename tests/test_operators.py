"""The general operators against brute-force versions computed in plain
Python on small made-up rows (ties, nulls, empty arms and repeated keys
included)."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from immunotally.operators.reshape import keep_first, keep_last, running_total, with_ordinal
from immunotally.operators.stats import box_outliers, box_stats, mann_whitney


def brute_u(xs, ys):
    """U of the first arm by counting pairs (ties count one half)."""
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in xs for y in ys)


def brute_p(xs, ys):
    n1, n2 = len(xs), len(ys)
    u = brute_u(xs, ys)
    big = max(u, n1 * n2 - u)
    values = xs + ys
    tied = len(set(values)) < len(values)
    if not tied and min(n1, n2) <= 8:
        # Every split of the pooled values into arms is equally likely.
        splits = list(itertools.combinations(range(n1 + n2), n1))
        upper = 0
        for pick in splits:
            chosen = [values[i] for i in pick]
            rest = [values[i] for i in range(n1 + n2) if i not in pick]
            upper += brute_u(chosen, rest) >= big
        return "exact", u, min(1.0, 2 * upper / len(splits))
    n = n1 + n2
    ties = sum(c ** 3 - c for c in (values.count(v) for v in set(values)))
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    if sigma == 0:
        return "asymptotic", u, 1.0
    z = (big - n1 * n2 / 2 - 0.5) / sigma
    return "asymptotic", u, min(1.0, math.erfc(z / math.sqrt(2)))


def _arm_rows(rng, group, n1, n2, pool):
    rows = [(group, "yes", float(rng.choice(pool))) for _ in range(n1)]
    rows += [(group, "no", float(rng.choice(pool))) for _ in range(n2)]
    return rows


@pytest.fixture(params=[False, True], ids=["histogram", "value_ranges"])
def many_values(request, spark):
    """Both ways of ranking; ranges of values stay apart although they are small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_mann_whitney_matches_brute_force(spark, many_values):
    rng = random.Random(7)
    rows = []
    rows += _arm_rows(rng, "small_distinct", 0, 0, [0])
    rows += [("small_distinct", "yes", v) for v in (1.5, 3.25, 7.0)]
    rows += [("small_distinct", "no", v) for v in (2.0, 4.0, 5.5, 9.75)]
    rows += _arm_rows(rng, "tied", 12, 9, [1.0, 2.0, 2.5, 3.0])
    rows += _arm_rows(rng, "large", 40, 35, list(np.round(np.linspace(0, 100, 400), 2)))
    rows += [("all_equal", "yes", 5.0)] * 4 + [("all_equal", "no", 5.0)] * 3
    rows += [("one_arm", "yes", 1.0), ("one_arm", "yes", 2.0)]
    rows += [("has_null", "yes", 1.0), ("has_null", "no", None), ("has_null", "no", 3.0)]
    rows += [("tied", "maybe", 99.0)]  # a third arm value is ignored
    df = spark.createDataFrame(rows, "g string, arm string, v double")
    got = {r.g: r for r in mann_whitney(df, ["g"], "v", "arm", "yes", "no", many_values=many_values).collect()}

    for g in ("small_distinct", "tied", "large", "all_equal"):
        xs = [v for gg, a, v in rows if gg == g and a == "yes"]
        ys = [v for gg, a, v in rows if gg == g and a == "no"]
        method, u, p = brute_p(xs, ys)
        r = got[g]
        assert (r.n1, r.n2) == (len(xs), len(ys))
        assert r.method == method, g
        assert r.u == pytest.approx(u)
        assert r.p_value == pytest.approx(p, rel=1e-9, abs=1e-12), g
    for g in ("one_arm", "has_null"):
        assert got[g].method == "undefined" and got[g].p_value is None and got[g].u is None
    assert (got["one_arm"].n1, got["one_arm"].n2) == (2, 0)


def _quartiles(values):
    return [float(np.percentile(values, q, method="linear")) for q in (25, 50, 75)]


def test_box_stats_and_outliers_match_brute_force(spark, many_values):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(50, 10) for _ in range(60)] + [150.0, -40.0],
        "ties": [1.0, 1.0, 2.0, 2.0, 2.0, 3.0, 40.0],
        "single": [4.5],
    }
    rows = [(g, round(v, 2)) for g, vs in groups.items() for v in vs] + [("spread", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_stats(df, ["g"], "v", many_values).collect()}
    assert (got["nulls"].n, got["nulls"].q1, got["nulls"].whisker_high) == (0, None, None)
    outliers = sorted((r.g, r.v) for r in box_outliers(df, ["g"], "v").collect())
    want_out = []
    for g, vs in groups.items():
        vs = [round(v, 2) for v in vs]
        q1, med, q3 = _quartiles(vs)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in vs if lo <= v <= hi]
        r = got[g]
        assert r.n == len(vs)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.whisker_low == pytest.approx(min(q1, min(inside)))
        assert r.whisker_high == pytest.approx(max(q3, max(inside)))
        want_out += [(g, v) for v in vs if v < r.whisker_low or v > r.whisker_high]
    assert outliers == sorted(want_out)


def test_with_ordinal_numbers_rows_without_gaps(spark):
    rng = random.Random(11)
    keys = rng.sample(range(100_000), 5_000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, name string").repartition(7)
    got = with_ordinal(df, ["k"], "pos", total="n").select("k", "pos", "n").collect()
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert {r.k: r.pos for r in got} == want
    assert {r.n for r in got} == {len(keys)}


def test_keep_first_and_last_keep_whole_rows(spark):
    rows = [("a", 1, None, "x"), ("a", 2, "later", "y"), ("b", 5, "only", None),
            ("a", 0, "first", None), (None, 3, "null key", "z")]
    df = spark.createDataFrame(rows, "k string, t int, v string, w string")
    first = {r.k: (r.v, r.w) for r in keep_first(df, ["k"], ["t"], ["v", "w"]).collect()}
    last = {r.k: (r.v, r.w) for r in keep_last(df, ["k"], ["t"], ["v", "w"]).collect()}
    assert first == {"a": ("first", None), "b": ("only", None), None: ("null key", "z")}
    assert last == {"a": ("later", "y"), "b": ("only", None), None: ("null key", "z")}


def test_running_total_spreads_a_group_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(g, v, rng.randint(0, 9)) for g in ("big", None) for v in rng.sample(range(10_000), 2_000)] + [("big", None, 4)]
    df = spark.createDataFrame(rows, "g string, v long, n long")
    got = {(r.g, r.v): (r.upto, r.all) for r in running_total(df, ["g"], "v", "n", "upto", "all").collect()}
    want = {}
    for g in ("big", None):
        own = sorted((v is None, v or 0, v, n) for gg, v, n in rows if gg == g)
        for (_, _, v, _), upto in zip(own, itertools.accumulate(n for *_, n in own)):
            want[g, v] = (upto, sum(n for *_, n in own))
    assert got == want
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
