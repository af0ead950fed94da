"""Scalar pieces of the rank test: the normal tail and the exact null
distribution of the Mann-Whitney U statistic."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def erfc(x: Column) -> Column:
    """Complementary error function, evaluated in the JVM.

    Spark has no built-in ``erfc``; commons-math3, which ships with Spark,
    has one. ``try_reflect`` returns null for a null argument.
    """
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        x.cast("double"),
    ).cast("double")


def normalise_population(c: Column) -> Column:
    """Population name as the panel spells it: trimmed, lower case, spaces
    turned into underscores ("nk cell" and "NK_CELL" become "nk_cell")."""
    return F.regexp_replace(F.lower(F.trim(c)), " ", "_")


def _u_null_counts(m: int, k: int) -> list[int]:
    """Number of arm arrangements giving each U = 0 .. m*k, for arm sizes
    ``m`` and ``k`` without ties.

    These are the coefficients of the Gaussian binomial coefficient, the
    product over i = 1..m of (1 - q^(k+i)) / (1 - q^i), built up one factor
    at a time with exact integers.
    """
    if m > k:
        m, k = k, m
    size = m * k + 1
    poly = np.zeros(size, dtype=object)
    poly[0] = 1
    for i in range(1, m + 1):
        a = k + i
        if a < size:
            shifted = poly[:-a].copy()
            poly[a:] = poly[a:] - shifted
        # Divide by (1 - q^i): a running sum along each residue class mod i.
        pad = (-size) % i
        grid = np.concatenate([poly, np.zeros(pad, dtype=object)]).reshape(-1, i)
        poly = np.cumsum(grid, axis=0).reshape(-1)[:size]
    return [int(v) for v in poly]


def exact_two_sided_p(n1: int, n2: int, u: float) -> float:
    """``min(1, 2 * P(U' >= U))`` with ``U = max(u, n1*n2 - u)`` under the
    exact null distribution of U for samples without ties."""
    big_u = max(u, n1 * n2 - u)
    counts = _u_null_counts(n1, n2)
    start = math.ceil(big_u)
    tail = sum(counts[start:]) if start < len(counts) else 0
    total = math.comb(n1 + n2, n1)
    return min(1.0, 2.0 * tail / total)


@F.pandas_udf(T.DoubleType())
def exact_mann_whitney_p(n1: pd.Series, n2: pd.Series, u: pd.Series) -> pd.Series:
    """Exact two-sided p-value per row; null where any input is null."""
    out = []
    for a, b, c in zip(n1, n2, u):
        if pd.isna(a) or pd.isna(b) or pd.isna(c):
            out.append(None)
        else:
            out.append(exact_two_sided_p(int(a), int(b), float(c)))
    return pd.Series(out, dtype="float64")
