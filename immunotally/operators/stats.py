"""Grouped statistics: box-plot quartiles and whiskers, outliers, the
Mann-Whitney U test and approximate quantiles.

Each statistic first folds the rows into a histogram of ``(group, value,
count)``. The histogram combines on the map side and its size is bounded by
the number of distinct values per group (at most 10,001 for percentages with
two decimals), not by the number of rows, so the per-group steps that need
ordered values never hold raw rows.

Values without such a bound, such as cell counts, need ``many_values``: ranks
then come from running sums over ranges of the values, and no task holds a
whole group's histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunotally.functions.stats import erfc, exact_mann_whitney_p
from immunotally.operators.frequency import null_safe_join
from immunotally.operators.reshape import running_total

BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high")
TEST_COLUMNS = ("n1", "n2", "u", "p_value", "method")


def histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by + [value, cnt]``: rows per distinct non-null value in each group."""
    return (df.where(F.col(value).isNotNull()).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("cnt")))


def _quartiles(hist: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The histogram with its group's quartiles as the array ``_q``, found by
    the values' places in the order."""
    v = F.col(value)
    placed = running_total(hist.withColumn("_known", F.when(v.isNotNull(), F.col("cnt")).otherwise(0)),
                           by, value, "_known", "_upto", "_n")

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_known") <= place) & (place < F.col("_upto")), v)).cast("double")

    quartiles = []
    for i in (1, 2, 3):
        quarters = (F.col("_n") - 1) * i
        low, part = F.floor(quarters / 4), F.pmod(quarters, F.lit(4)) / 4
        quartiles.append((low, F.max(part), value_at(low), value_at(low + 1)))
    found = placed.groupBy(*by).agg(F.array(*[
        F.when(part > 0, (1 - part) * below + part * above).otherwise(below) for _, part, below, above in quartiles]).alias("_q"))
    return null_safe_join(placed.drop("_known", "_upto", "_n"), found, by)


def box_stats(df: DataFrame, by: Sequence[str], value: str, many_values: bool = False) -> DataFrame:
    """Quartiles and whiskers of ``value`` per group, as a default box plot
    draws them.

    Null values are left out. Quartiles interpolate linearly at position
    ``p * (n - 1)``. The fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR`` are
    inclusive; ``whisker_low`` is the smaller of q1 and the least value at or
    above the low fence, ``whisker_high`` the larger of q3 and the greatest
    value at or below the high fence. Columns: ``by`` + n, q1, median, q3,
    whisker_low, whisker_high. A group whose values are all null gets ``n``
    0 and null statistics.
    """
    # Null values form a histogram row of their own, so every group present
    # in the input is reported from this one pass.
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    v, group = F.col(value), Window.partitionBy(*by)
    quartile = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt"))
    known = _quartiles(hist, by, value) if many_values else hist.withColumn("_q", quartile.over(group))
    reach = (F.col("_q")[2] - F.col("_q")[0]) * 1.5
    out = known.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("n"),
        F.any_value("_q").alias("_q"),
        F.min(F.when(v >= F.col("_q")[0] - reach, v)).alias("_low"),
        F.max(F.when(v <= F.col("_q")[2] + reach, v)).alias("_high"))
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    return out.select(*by, "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
                      F.least(q1, F.col("_low")).alias("whisker_low"), F.greatest(q3, F.col("_high")).alias("whisker_high"))


def box_outliers(df: DataFrame, by: Sequence[str], value: str, stats: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose non-null ``value`` lies strictly outside its
    group's whiskers. ``stats`` defaults to :func:`box_stats` of ``df``; it
    has one row per group, so the join sends that small side to the rows."""
    if stats is None:
        stats = box_stats(df, by, value)
    whiskers = stats.select(*by, "whisker_low", "whisker_high")
    joined = null_safe_join(df.where(F.col(value).isNotNull()), whiskers, by)
    return (joined.where((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
            .drop("whisker_low", "whisker_high"))


def mann_whitney(df: DataFrame, by: Sequence[str], value: str, arm: str,
                 first: str, second: str, groups: DataFrame | None = None, *,
                 weight: str | None = None, many_values: bool = False) -> DataFrame:
    """Two-sided Mann-Whitney U test of ``value`` between two arms, per group.

    Rows whose ``arm`` is neither ``first`` nor ``second`` are ignored. ``n1``
    and ``n2`` count the arms' rows; ``u`` is the first arm's statistic, the
    sum of its midranks minus ``n1(n1+1)/2``. A group with an empty arm or a
    null value gets null ``u`` and ``p_value`` and method ``undefined``.
    Without ties and with ``min(n1, n2) <= 8`` the p-value is exact; otherwise
    it is the normal approximation with tie and continuity corrections, and 1
    when every value is equal.

    Midranks come from a running sum over the group's histogram, so only one
    row per distinct value is ordered. ``groups`` lists the groups to report
    (for example every panel population); by default, the groups present.
    A row counts as often as its column ``weight`` says, once by default.
    """
    rows = df.where(F.col(arm).isin(first, second))
    times = F.lit(1) if weight is None else F.col(weight)
    is1 = F.when(F.col(arm) == first, times).otherwise(0).cast("long")
    is2 = F.when(F.col(arm) == second, times).otherwise(0).cast("long")
    # One histogram row per (group, value), null values as a row of their
    # own; arm sizes, the null check, midranks and tie terms all come from it,
    # so the input is read once.
    hist = rows.groupBy(*by, value).agg(F.sum(is1).alias("_c1"), F.sum(is2).alias("_c2"))
    present = F.col(value).isNotNull()
    w = (Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = F.col("_c1") + F.col("_c2")
    if many_values:
        ranked = running_total(hist.withColumn("_t", t), by, value, "_t", "_upto", "_all")
    else:
        ranked = hist.withColumn("_upto", F.sum(t).over(w))
    ranked = ranked.withColumn("_mid", F.when(present, F.col("_upto").cast("double") - (t - 1).cast("double") / 2))
    stats = ranked.groupBy(*by).agg(
        F.sum("_c1").alias("n1"), F.sum("_c2").alias("n2"),
        F.max(~present).alias("_has_null"),
        F.sum(F.col("_c1") * F.col("_mid")).alias("_r1"),
        F.sum(F.when(present, t.cast("double") ** 3 - t.cast("double"))).alias("_ties"),
        F.max(F.when(present, t)).alias("_max_t"),
    )
    if groups is not None:
        stats = null_safe_join(groups.select(*by).distinct(), stats, by, "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("long")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("long")
    stats = stats.withColumn("n1", n1).withColumn("n2", n2)
    n1d, n2d = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1d + n2d
    defined = (F.col("n1") > 0) & (F.col("n2") > 0) & ~F.coalesce(F.col("_has_null"), F.lit(False))
    u = F.col("_r1") - n1d * (n1d + 1) / 2
    stats = stats.withColumn("u", F.when(defined, u))
    big_u = F.greatest(F.col("u"), n1d * n2d - F.col("u"))
    exact = defined & (F.col("_max_t") <= 1) & (F.least(F.col("n1"), F.col("n2")) <= 8)
    sigma = F.sqrt(n1d * n2d / 12 * ((n + 1) - F.col("_ties") / (n * (n - 1))))
    z = (big_u - n1d * n2d / 2 - 0.5) / sigma
    asym_p = F.when(sigma > 0, F.least(F.lit(1.0), erfc(z / F.sqrt(F.lit(2.0))))).otherwise(F.lit(1.0))
    exact_p = exact_mann_whitney_p(F.when(exact, F.col("n1")), F.when(exact, F.col("n2")), F.when(exact, F.col("u")))
    method = F.when(~defined, F.lit("undefined")).when(exact, F.lit("exact")).otherwise(F.lit("asymptotic"))
    return stats.select(
        *by, "n1", "n2", "u",
        F.when(~defined, F.lit(None).cast("double")).when(exact, exact_p).otherwise(asym_p).alias("p_value"),
        method.alias("method"),
    )


def label_significance(tests: DataFrame, by: Sequence[str], alpha: float = 0.05, decimals: int = 4) -> DataFrame:
    """``by + [p_value, result]``: 'SIGNIFICANT' when the unrounded p-value is
    below ``alpha``, else 'not significant' (also when undefined); p rounded
    half to even. No multiple-testing correction is applied."""
    p = F.col("p_value")
    return tests.select(
        *by,
        F.bround(p, decimals).alias("p_value"),
        F.when(p.isNotNull() & (p < alpha), F.lit("SIGNIFICANT")).otherwise(F.lit("not significant")).alias("result"),
    )


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """``by + [n, q1, median, q3]`` from a mergeable quantile sketch.

    Each quartile is an observed value whose rank is within ``n / accuracy``
    of the exact rank. Memory per group is bounded by ``accuracy``, whatever
    the number of distinct values. ``n`` is exact.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
