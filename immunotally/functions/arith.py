"""Exact decimal arithmetic on integer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero."""
    return F.call_function("div", a, b)


def exact_percentage(part: Column, total: Column, decimals: int = 2) -> Column:
    """``100 * part / total`` rounded half away from zero, computed exactly.

    The quotient is rounded in integer arithmetic, so a share that lies on a
    decimal half (201 of 20000 is 1.005 %) always rounds away from zero, which
    floating-point division cannot promise. The result is the double nearest
    to the rounded decimal. Null when ``total`` is zero or either side is null.
    """
    scale = 10 ** decimals

    def rounded(kind: str) -> Column:
        num = part.cast(kind) * F.lit(100 * scale).cast(kind if kind == "long" else "decimal(8,0)")
        a, b = F.abs(num), F.abs(total.cast(kind))
        magnitude = _div(a * 2 + b, b * 2)
        return F.when((part < 0) != (total < 0), -magnitude).otherwise(magnitude).cast("double") / F.lit(float(scale))

    # longs hold these products for counts up to 2e14; decimals take any count
    small = (F.abs(part.cast("double")) < 2e14) & (F.abs(total.cast("double")) < 4e18)
    return F.when(total != 0, F.when(small, rounded("long")).otherwise(rounded("decimal(20,0)")))
