"""Cleaning across lines and sources: one spelling for each value of the sheet,
and the fields on which two sources of the same samples disagree."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunotally import schema as S
from immunotally.functions.parsing import is_missing
from immunotally.operators.frequency import without_copies
from immunotally.operators.reshape import keep_last
from immunotally.sources.sheet import check_fields
from immunotally.workspace import checkpointed

HARMONISED_FIELDS = ("project", "condition", "sex", "treatment", "response", "sample_type")
#: A table of at most this many characters is sent to every task.
SMALL_TABLE_CHARS = 10_000_000


def _fold(text: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.lower().split())


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Texts without case, accents and needless white space."""
    return texts.map(_fold, na_action="ignore")


def harmonise(raw: DataFrame) -> DataFrame:
    """The sheet's lines, once each, with one spelling for all variants of a
    value in the categorical fields.

    Variants differ in case, accents and white space only. The spelling on the
    most lines is taken, the smallest by code point among equals. Missing
    fields stay as they are. Only distinct texts are compared, and only those
    that change are joined to the lines. Lines without a copy are not shuffled.
    """
    check_fields(raw)
    columns = [*S.SHEET_LINEAGE, *S.SHEET_FIELDS]
    out = without_copies(raw.select(*columns), ["src_file", "src_row"])
    spellings = (out.unpivot(["src_file", "src_row"], list(HARMONISED_FIELDS), "field", "text").where(~is_missing(F.col("text")))
                 .groupBy("field", "text").agg(F.count("*").alias("n")).withColumn("value", folded("text")))
    best = F.min_by("text", F.struct(-F.col("n"), "text")).over(Window.partitionBy("field", "value"))
    changed = checkpointed(spellings.withColumn("best", best).where(F.col("text") != F.col("best")).select("field", "text", "best"))
    size = changed.agg(F.coalesce(F.sum(F.length("text") + F.length("best") + 50), F.lit(0)).alias("chars")).first().chars
    for field in HARMONISED_FIELDS:
        own = changed.where(F.col("field") == field).select(F.col("text").alias(field), "best")
        out = (out.join(F.broadcast(own) if size <= SMALL_TABLE_CHARS else own, field, "left")
               .withColumn(field, F.coalesce("best", field)).drop("best"))
    return out.select(*columns)


def disagreements(lab: DataFrame, site: DataFrame) -> DataFrame:
    """Every field in which a lab's sample differs from the site's sample of
    the same name: ``sample, column_name, lab_value, site_value, lab_file,
    site_file``.

    Both sides are typed sheet lines (see :func:`immunotally.sources.sheet.scan_sheet`);
    a sample's latest line stands for it. Null equals null only. A sample that
    the site lacks gives one row, for the column ``sample``.
    """
    fields = [f for f in S.SHEET_FIELDS if f != "sample"]

    def latest(lines: DataFrame, side: str) -> DataFrame:
        named = keep_last(lines.where(F.col("sample").isNotNull()), ["sample"], S.LINE_ORDER, ["src_file", *fields])
        return named.select("sample", F.struct("src_file", *[F.col(f).cast("string").alias(f) for f in fields]).alias(side))

    both = latest(lab, "lab").join(latest(site, "site"), "sample", "left")

    def entry(name: str, lab_value: Column, site_value: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), lab_value.alias("lab_value"), site_value.alias("site_value"))

    absent = F.col("site").isNull()
    entries = [F.when(absent, entry("sample", F.col("sample"), F.lit(None).cast("string")))]
    entries += [F.when(~absent & ~F.col(f"lab.{f}").eqNullSafe(F.col(f"site.{f}")), entry(f, F.col(f"lab.{f}"), F.col(f"site.{f}")))
                for f in fields]
    return (both.select("sample", F.inline(F.array_compact(F.array(*entries))), "lab.src_file", F.col("site.src_file").alias("site_file"))
            .withColumnRenamed("src_file", "lab_file"))
