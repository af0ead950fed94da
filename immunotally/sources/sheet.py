"""The wide sample sheet: one row per blood sample, as sites export it.

A raw sheet row holds the fifteen export fields as text plus its lineage
(``src_file``, ``src_row``, ``file_time``). A *line* is one
``(src_file, src_row)``; a re-delivered line repeats exactly and counts once.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunotally.functions.parsing import is_missing, missing_to_null, whole_number
from immunotally.schema import (
    SHEET_FIELDS,
    SHEET_INTEGER_FIELDS,
    SHEET_LINEAGE,
    SHEET_REQUIRED_FIELDS,
    SHEET_TEXT_FIELDS,
)

RAW_SHEET = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType()),
     T.StructField("file_time", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in SHEET_FIELDS]
)

SCANNED_SHEET = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType()),
     T.StructField("file_time", T.TimestampType())]
    + [T.StructField(f, T.LongType() if f in SHEET_INTEGER_FIELDS else T.StringType())
       for f in SHEET_FIELDS]
    + [T.StructField("bad_columns", T.ArrayType(T.StringType()))]
)


def check_fields(df: DataFrame) -> None:
    """Fail, naming the columns, when the sheet lacks an export field."""
    missing = [f for f in SHEET_LINEAGE + SHEET_FIELDS if f not in df.columns]
    if missing:
        raise ValueError(f"sample sheet lacks column(s): {', '.join(missing)}")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per line, with ``n_copies`` the number of times it was delivered.

    Copies of a line are identical, so any copy's fields stand for the line.
    The aggregation is partial on the map side, so a line delivered many
    times costs one row per task before the shuffle.
    """
    check_fields(raw)
    return raw.groupBy("src_file", "src_row").agg(
        F.count(F.lit(1)).alias("n_copies"),
        *[F.any_value(c).alias(c) for c in ("file_time",) + SHEET_FIELDS],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type the fields of distinct lines.

    Missing-value tokens become null; text keeps its exact spelling; integer
    fields parse as whole numbers, and a field that does not parse becomes
    null with its name in ``bad_columns`` (export order). ``missing_columns``
    lists required fields that are missing. The raw text of each field is kept
    as ``raw_<field>``.

    Each field's checks are also kept as boolean columns (``_bad_<field>``,
    ``_missing_<field>``) and the lists are built from them, so later
    filters and reports refer to a flag instead of repeating the parse.
    """
    cols = [F.col(c) for c in ("src_file", "src_row", "file_time")]
    flags = []
    for f in SHEET_FIELDS:
        if f in SHEET_INTEGER_FIELDS:
            value, invalid = whole_number(F.col(f))
            cols.append(value.alias(f))
            flags.append(invalid.alias(f"_bad_{f}"))
        else:
            cols.append(missing_to_null(F.col(f)).alias(f))
        if f in SHEET_REQUIRED_FIELDS:
            flags.append(is_missing(F.col(f)).alias(f"_missing_{f}"))
    cols += [F.col(f).alias(f"raw_{f}") for f in SHEET_FIELDS]
    if "n_copies" in lines.columns:
        cols.append(F.col("n_copies"))
    typed = lines.select(*cols, *flags)
    bad = F.array_compact(F.array(*[F.when(F.col(f"_bad_{f}"), F.lit(f)) for f in SHEET_INTEGER_FIELDS]))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_missing_{f}"), F.lit(f)) for f in SHEET_REQUIRED_FIELDS]))
    any_flag = F.lit(False)
    for name in flag_columns():
        any_flag = any_flag | F.col(name)
    return (typed.withColumn("bad_columns", bad).withColumn("missing_columns", missing)
            .withColumn("has_problem", any_flag))


def flag_columns() -> list[str]:
    """Names of the per-field check columns :func:`parse_lines` adds."""
    return ([f"_bad_{f}" for f in SHEET_FIELDS if f in SHEET_INTEGER_FIELDS]
            + [f"_missing_{f}" for f in SHEET_FIELDS if f in SHEET_REQUIRED_FIELDS])


def scan_sheet(raw: DataFrame) -> DataFrame:
    """One typed row per line of the sheet (see :func:`parse_lines`), with the
    columns of a typed sheet plus ``bad_columns``."""
    return parse_lines(distinct_lines(raw)).select(*SCANNED_SHEET.fieldNames())


def _headers(spark: SparkSession, paths: str | list[str], glob: str) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    """The files under ``paths``, as URLs, by their line ends and the column names in their first record."""
    def files(kind: str) -> DataFrameReader:
        return spark.read.format(kind).option("recursiveFileLookup", True).option("pathGlobFilter", glob)

    text = files("text").option("lineSep", "\n").load(paths)
    lines = (text.where((F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S"))
             .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")))
    first = {r.file: r.header for r in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).toLocalIterator()}
    out: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for (file,) in files("binaryFile").load(paths).select("_metadata.file_path").toLocalIterator():
        line = first.get(file, "").removeprefix("\ufeff")
        names = next(csv.reader([line.removesuffix("\r")]), [])
        missing = [f for f in SHEET_FIELDS if f not in names]
        if missing:
            raise ValueError(f"{unquote(file)} lacks column(s): {', '.join(missing)}")
        out.setdefault(("\r\n" if line.endswith("\r") else "\n", tuple(names)), []).append(file)
    return out


def _read_layout(spark: SparkSession, line_end: str, names: tuple[str, ...], files: list[str]) -> DataFrame:
    """The records of files with the same header, and their order of reading."""
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))] + [T.StructField("_record", T.StringType())])
    # a path may hold characters that would stand for others in a pattern
    plain = [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(file)) for file in files]
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", line_end)
            .option("columnNameOfCorruptRecord", "_record").option("recursiveFileLookup", True).csv(plain))
    # the whole record is kept where its length is not the header's; only longer ones are wrong
    bare = F.regexp_replace("_record", '"[^"]*+"', "")
    size = F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1
    return rows.select(
        F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_modification_time").alias("file_time"),
        F.monotonically_increasing_id().alias("_at"), F.when(size > len(names), size).alias("_size"), F.lit(len(names)).alias("_columns"),
        *[F.when(F.col(f"_{names.index(f)}") != "", F.col(f"_{names.index(f)}")).alias(f) for f in SHEET_FIELDS])


def read_sheet_csv(spark: SparkSession, paths: str | list[str], glob: str = "*") -> DataFrame:
    """Raw sheet rows from the export CSV files under ``paths`` whose names
    match ``glob``. ``src_file`` is a file's path, ``file_time`` its
    modification time, ``src_row`` the place of a record among its data records.

    Each file's columns are bound by its own header: their order does not
    matter, others are ignored, and a missing one fails the read, naming file
    and column. Quoted fields may hold commas, doubled quotes and line breaks.
    Fields that a short record lacks are null; a record with more fields than
    the header fails the read.

    Files with the same header and line ends are read together, so there are as
    many scans as kinds of files. One task reads a file, since only its start tells where quotes open.
    """
    parts = [_read_layout(spark, *layout, files) for layout, files in _headers(spark, paths, glob).items()]
    if not parts:
        return spark.createDataFrame([], RAW_SHEET)
    rows = (reduce(DataFrame.unionByName, parts)
            .withColumn("src_row", F.row_number().over(Window.partitionBy("src_file").orderBy("_at")).cast("long"))
            .withColumn("src_file", F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))))
    told = F.concat("src_file", F.lit(", record "), "src_row", F.lit(": "), "_size", F.lit(" fields, but "), "_columns", F.lit(" columns"))
    return rows.where(F.when(F.col("_size").isNotNull(), F.raise_error(told).cast("boolean")).otherwise(True)).select(*RAW_SHEET.fieldNames())


def scan_exports(raw: DataFrame) -> DataFrame:
    """One typed row per record of export files, copies kept."""
    return parse_lines(raw).select(*SCANNED_SHEET.fieldNames())
