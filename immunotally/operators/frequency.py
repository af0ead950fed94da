"""Per-group totals, shares and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunotally.functions.arith import exact_percentage
from immunotally.workspace import stored_once

#: Bits that tell which keys may occur in a table.
SLOTS = 1 << 26


def with_total(df: DataFrame, by: Sequence[str], value: str, name: str = "total_count") -> DataFrame:
    """Add the sum of ``value`` over each ``by`` group to every row, in one
    pass and one shuffle. A group's rows meet in one task, which can spill, so
    ``by`` should name small groups such as a sample's counts."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*by)))


def likely_matches(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``wanted``, and those of some
    other keys: all rows of a key stay or none.

    Each key sets one of ``SLOTS`` bits, which every task gets, so a join that
    follows need not shuffle the rows that cannot match. The bits take a bounded
    number of megabytes, however many keys there are."""
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6).alias("_word"), F.pmod(slot, F.lit(64)).cast("int")
    bits = (wanted.select(word, bit.alias("_bit")).groupBy("_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    return (df.withColumn("_word", word).join(F.broadcast(bits), "_word")
            .where(F.getbit("_bits", bit) == 1).select(*df.columns))


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, where rows with equal ``keys`` are copies of each other.

    Only the keys are shuffled, to find those held more than once. The rows of these,
    and of keys that share a bit with them (see :func:`likely_matches`), are then
    brought together; all others stay in their partition."""
    repeated = stored_once(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys))
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6).alias("_word"), F.pmod(slot, F.lit(64)).cast("int")
    bits = (repeated.select(word, bit.alias("_bit")).groupBy("_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    marked = (df.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
              .withColumn("_copied", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))))
    together = marked.where("_copied").groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in df.columns if c not in keys])
    return marked.where("NOT _copied").select(*df.columns).unionByName(together)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, keeping one
    copy of each key column (the left one)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_percentage(df: DataFrame, by: Sequence[str], value: str,
                    total: str = "total_count", name: str = "percentage") -> DataFrame:
    """Add the group total and each row's exact percentage of it (2 decimals,
    half away from zero; null for a zero total)."""
    return with_total(df, by, value, total).withColumn(name, exact_percentage(F.col(value), F.col(total)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``, largest count first, then by
    value: ``column, count``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(column)))
