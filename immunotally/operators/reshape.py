"""Deduplication, unpivoting and dense numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunotally.operators.frequency import null_safe_join
from immunotally.workspace import stored_once


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the key's first row in
    ``order``, nulls included.

    ``min_by`` over a struct keeps the whole first row together (unlike
    ``first(ignorenulls=True)``, which mixes rows), and it aggregates
    partially on the map side, so a key holding many rows does not pile up
    in one task.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """As :func:`keep_first`, keeping the last row in ``order``."""
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str) -> DataFrame:
    """Unpivot ``values`` into ``(name, value)`` rows, one per value column,
    keeping nulls (SQL ``UNPIVOT`` would drop them)."""
    return df.unpivot(list(ids), list(values), name, value)


def with_ordinal(df: DataFrame, order: Sequence[str], name: str, total: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (no gaps).

    The rows are range-partitioned on the order and sorted inside each
    partition; the scan position gives each row its rank inside its
    partition, and a running sum over the per-partition counts (one row per
    partition, however large the data) gives the partition's offset. The
    numbered rows are stored so that both uses see the same layout, even when
    an executor is lost. ``order`` must be unique per row. With
    ``total`` the row count is added as that column.
    """
    return numbered(stored_in_order(df.repartitionByRange(*order).sortWithinPartitions(*order)), name, total)


def stored_in_order(df: DataFrame) -> DataFrame:
    """The rows, computed once and stored, ready for :func:`numbered`."""
    return stored_once(df.withColumn("_mid", F.monotonically_increasing_id()))


def numbered(ranged: DataFrame, name: str, total: str | None = None) -> DataFrame:
    """Add ``name`` = the 1-based position of each row in the order in which
    :func:`stored_in_order` stored it; no row is shuffled for it."""
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        sizes = sizes.withColumn(total, F.sum("_n").over(Window.partitionBy(F.lit(0))))
    keep = ["_part", "_first", "_offset"] + ([total] if total else [])
    out = ranged.join(F.broadcast(sizes.select(*keep)), part == F.col("_part"))
    out = out.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
    return out.drop("_mid", "_part", "_first", "_offset")


def running_total(df: DataFrame, by: Sequence[str], order: str, value: str, name: str, total: str) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the group's rows up to and
    including this one in ``order`` (nulls last), and ``total`` = its sum over
    the whole group. ``order`` must be unique within a group.

    Each task sums a range of the order, and the sums of the ranges before it
    are added, so a group of any size is spread over many tasks. The rows are
    stored, since both steps must see the same ranges.
    """
    ranged = stored_once(df.repartitionByRange(*by, F.col(order).asc_nulls_last())
                          .withColumn("_range", F.spark_partition_id()))
    pieces = ranged.groupBy(*by, "_range").agg(F.sum(value).alias("_sum"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*by, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
                           F.sum("_sum").over(group).alias(total))
    within = (Window.partitionBy(*by, "_range").orderBy(F.col(order).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = null_safe_join(ranged.withColumn("_within", F.sum(value).over(within)), pieces, [*by, "_range"])
    return summed.withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")
