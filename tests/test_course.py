"""The change from baseline and the response prediction on small made-up
tables, against values worked out by hand and a plain gradient descent."""

from __future__ import annotations

import random

import numpy as np
import pytest

from immunotally import schema as S
from immunotally.plans import trial as tr


def _tables(spark, samples, counts):
    """``samples``: (sample, patient, response, time); ``counts``: (sample, population, count)."""
    patients = sorted({p for _, p, _, _ in samples})
    return (spark.createDataFrame([(i, *c) for i, c in enumerate(counts)], S.CELL_COUNTS),
            spark.createDataFrame([(s, p, "PBMC", "miraclib", r, t) for s, p, r, t in samples], S.SAMPLES),
            spark.createDataFrame([(p, "prj1", 50, "F", "melanoma") for p in patients], S.PATIENTS))


def test_change_from_baseline_pools_the_patients_baseline_samples(spark):
    samples = [("a0", "a", None, 0), ("a1", "a", "yes", 0), ("a7", "a", "yes", 7), ("b7", "b", "no", 7),
               ("c0", "c", "no", 0), ("c7", "c", "no", 7), ("d", "d", "yes", None)]
    counts = [("a0", "b_cell", 10), ("a0", "nk_cell", 30), ("a1", "b_cell", 20), ("a1", "nk_cell", 40),
              ("a7", "b_cell", 1), ("a7", "monocyte", 3), ("b7", "b_cell", 5), ("c0", "b_cell", 0), ("c7", "b_cell", 2),
              ("d", "b_cell", 1)]
    rows = tr.change_from_baseline(*_tables(spark, samples, counts)).collect()
    got = {(r.sample_id, r.population): (r.patient_id, r.percentage, r.baseline_percentage, r.change) for r in rows}
    assert len(rows) == 4
    assert got == {("a7", "b_cell"): ("a", 25.0, 30.0, -5.0), ("a7", "monocyte"): ("a", 75.0, None, None),
                   ("b7", "b_cell"): ("b", 100.0, None, None), ("c7", "b_cell"): ("c", 100.0, None, None)}


def test_response_prediction_matches_gradient_descent(spark):
    rng = random.Random(5)
    samples = [(f"s{i}", f"p{i}", rng.choice(["yes", "no", None]), 0) for i in range(60)]
    cells = {s: [rng.randint(50, 400) + (150 if r == "yes" and k == 2 else 0) for k in range(5)] for s, _, r, _ in samples}
    counts = [(s, p, n) for s, ns in cells.items() for p, n in zip(S.POPULATIONS, ns)]
    counts.append(("s0", "b_cell", 1))  # a repeated population: the sample is left out
    rows = tr.response_prediction(*_tables(spark, samples, counts)).collect()
    got = {r.sample_id: r.probability for r in rows}
    assert set(got) == {s for s, _, _, _ in samples[1:]} and len(rows) == 59

    x = np.array([[round(100 * n / sum(cells[s]), 2) for n in cells[s]] for s, _, _, _ in samples[1:]])
    known = np.array([r is not None for _, _, r, _ in samples[1:]])
    y = np.array([1.0 if r == "yes" else -1.0 for _, _, r, _ in samples[1:]])[known]
    x = (x - x[known].mean(axis=0)) / x[known].std(axis=0, ddof=1)
    b, w = 0.0, np.zeros(5)
    for _ in range(50_000):
        slope = -y / (1 + np.exp(y * (b + x[known] @ w))) / len(y)
        b, w = b - 0.5 * slope.sum(), w - 0.5 * (slope @ x[known] + 0.01 * w)
    want = 1 / (1 + np.exp(-(b + x @ w)))
    assert [got[s] for s, _, _, _ in samples[1:]] == pytest.approx(want.tolist(), rel=1e-3)


def test_response_prediction_needs_both_outcomes(spark):
    samples = [("s1", "p1", "yes", 0), ("s2", "p2", None, 0)]
    counts = [(s, p, 10) for s in ("s1", "s2") for p in S.POPULATIONS]
    out = tr.response_prediction(*_tables(spark, samples, counts))
    assert out.columns == ["sample_id", "patient_id", "response", "probability"] and out.count() == 0
