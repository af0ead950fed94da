"""Jobs over the wide sample sheet: typed scans, the problems that break a
load, the tables a load derives from it, and audits of the deliveries.

Every function takes the raw sheet rows (see :mod:`immunotally.sources.sheet`)
as a DataFrame. Copies of a delivered line are identical, so jobs whose result
does not depend on how often a line was delivered (distinct values, keep-first
by subject, distinct counts) work on the raw rows and skip the shuffle that
collapses copies; jobs that emit one row per line collapse them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.functions.parsing import is_missing
from immunotally.operators.quality import orphans
from immunotally.operators.reshape import keep_first, keep_last, to_long, with_ordinal
from immunotally.sources.sheet import check_fields, distinct_lines, parse_lines, scan_sheet

__all__ = [
    "bad_values",
    "cell_count_ids",
    "dedup_patients",
    "distinct_projects",
    "file_audit",
    "late_files",
    "latest_valid_lines",
    "lines",
    "patient_conflicts",
    "project_samples",
    "repeated_samples",
    "sample_changes",
    "scan_sheet",
    "unpivot_counts",
    "value_profile",
    "valid_lines",
    "quarantine",
]

SAMPLE_COLUMNS = ("sample_id", "patient_id", "sample_type", "treatment", "response", "time_from_treatment_start")
COMPARED_SAMPLE_COLUMNS = SAMPLE_COLUMNS[1:]
PROFILED_COLUMNS = ("project", "condition", "sex", "treatment", "response", "sample_type",
                    "time_from_treatment_start")
PATIENT_ATTRIBUTES = (("project", "project_id"), ("age", "age"), ("sex", "sex"), ("condition", "indication"))


def _order() -> Column:
    return F.struct(*[F.col(c) for c in S.LINE_ORDER])


def lines(raw: DataFrame) -> DataFrame:
    """One parsed row per distinct line, with ``n_copies``, the raw text of
    every field (``raw_<field>``), ``bad_columns``, ``missing_columns`` and
    ``has_problem``."""
    return parse_lines(distinct_lines(raw))


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Parsed raw rows, copies of a line kept (no shuffle)."""
    check_fields(raw)
    return parse_lines(raw)


# --- problems ---------------------------------------------------------------

def bad_values(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per (line, field) that breaks the load: ``not_integer`` for an
    integer field holding text that is not a whole number, ``missing`` for a
    required field that is null or a missing-value token. ``raw_value`` is
    the stored text. ``parsed`` overrides the parsed lines."""
    parsed = (parsed if parsed is not None else lines(raw)).where(F.col("has_problem"))
    entries = []
    for f in S.SHEET_FIELDS:
        checks = []
        if f in S.SHEET_INTEGER_FIELDS:
            checks.append((F.col(f"_bad_{f}"), "not_integer"))
        if f in S.SHEET_REQUIRED_FIELDS:
            checks.append((F.col(f"_missing_{f}"), "missing"))
        for cond, problem in checks:
            entries.append(F.when(cond, F.struct(F.lit(f).alias("column_name"),
                                                 F.col(f"raw_{f}").alias("raw_value"),
                                                 F.lit(problem).alias("problem"))))
    return (parsed.select("src_file", "src_row", F.array_compact(F.array(*entries)).alias("_p"))
            .select("src_file", "src_row", F.inline("_p")))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Parsed lines without any problem."""
    return lines(raw).where(~F.col("has_problem"))


def quarantine(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Lines with problems, one row each, with their raw fields and the
    problem lists, for review and re-delivery. ``parsed`` overrides the
    parsed lines (see :func:`lines`)."""
    rows = parsed if parsed is not None else lines(raw)
    return (rows.where(F.col("has_problem"))
            .select("src_file", "src_row", "file_time", "n_copies",
                    *[F.col(f"raw_{f}").alias(f) for f in S.SHEET_FIELDS],
                    "bad_columns", "missing_columns"))


def latest_valid_lines(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per sample, the valid line with the largest (file_time, src_file,
    src_row), with its lineage and typed fields; the sample's latest export
    wins over earlier ones. ``parsed`` overrides the parsed lines."""
    rows = parsed if parsed is not None else lines(raw)
    valid = rows.where(~F.col("has_problem"))
    cols = [c for c in (*S.SHEET_LINEAGE, *S.SHEET_FIELDS) if c != "sample"]
    return keep_last(valid, ["sample"], S.LINE_ORDER, cols)


# --- derived tables ----------------------------------------------------------

def distinct_projects(raw: DataFrame) -> DataFrame:
    """``project_id``: every distinct non-missing project text over all lines,
    valid or not, compared exactly."""
    check_fields(raw)
    p = F.col("project")
    return raw.where(~is_missing(p)).select(p.alias("project_id")).distinct()


def dedup_patients(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per non-missing subject with the attributes of its first line
    in (file_time, src_file, src_row) order, nulls included. ``parsed``
    overrides the parsed lines, for example the valid lines only."""
    rows = parsed if parsed is not None else parsed_rows(raw)
    rows = rows.where(F.col("subject").isNotNull())
    first = keep_first(rows, ["subject"], S.LINE_ORDER, [c for c, _ in PATIENT_ATTRIBUTES])
    return first.select(F.col("subject").alias("patient_id"),
                        *[F.col(c).alias(name) for c, name in PATIENT_ATTRIBUTES])


def patient_conflicts(raw: DataFrame) -> DataFrame:
    """Subjects whose lines disagree on project, age, sex or condition (null
    is a value of its own): ``subject, n_lines, conflicting_columns``."""
    rows = parsed_rows(raw).where(F.col("subject").isNotNull())
    attrs = [c for c, _ in PATIENT_ATTRIBUTES]
    # Copies of a line are folded first (on the map side), so each subject
    # then holds one row per distinct line and no list is collected.
    per_line = rows.groupBy("subject", "src_file", "src_row").agg(*[F.any_value(c).alias(c) for c in attrs])
    per_subject = per_line.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[((F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)).alias(f"_differs_{c}") for c in attrs])
    conflicting = F.array_compact(F.array(*[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in attrs]))
    return (per_subject.withColumn("conflicting_columns", conflicting)
            .where(F.size("conflicting_columns") > 0)
            .select("subject", "n_lines", "conflicting_columns"))


def project_samples(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One sample row per line, without deduplication: ``src_file, src_row``
    and the six sample columns, renamed."""
    rows = parsed if parsed is not None else lines(raw)
    return rows.select("src_file", "src_row", F.col("sample").alias("sample_id"),
                       F.col("subject").alias("patient_id"), "sample_type", "treatment", "response",
                       "time_from_treatment_start")


def unpivot_counts(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Five long rows per line, one per panel population, null counts kept:
    ``src_file, src_row, sample_id, population, count``."""
    rows = parsed if parsed is not None else lines(raw)
    base = rows.select("src_file", "src_row", F.col("sample").alias("sample_id"), *S.POPULATIONS)
    return to_long(base, ["src_file", "src_row", "sample_id"], S.POPULATIONS, "population", "count")


def cell_count_ids(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Long count rows numbered as a fresh load numbers them: with ``N``
    lines and ``r`` a line's 1-based position in (file_time, src_file,
    src_row) order, the row of population ``i`` (0-based, panel order) gets
    ``id = i * N + r``."""
    rows = parsed if parsed is not None else lines(raw)
    base = rows.select(*S.LINE_ORDER, F.col("sample").alias("sample_id"), *S.POPULATIONS)
    numbered = with_ordinal(base, S.LINE_ORDER, "_r", total="_n")
    index = {p: i for i, p in enumerate(S.POPULATIONS)}
    long = to_long(numbered, ["_r", "_n", "sample_id"], S.POPULATIONS, "population", "count")
    pop_index = F.coalesce(*[F.when(F.col("population") == p, F.lit(i)) for p, i in index.items()])
    return long.select((pop_index.cast("long") * F.col("_n") + F.col("_r")).alias("id"),
                       "sample_id", "population", "count")


# --- audits -------------------------------------------------------------------

def value_profile(raw: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Every distinct raw text of the categorical columns with the number of
    distinct lines holding it: ``column_name, value, n_lines, is_missing``."""
    check_fields(raw)
    # Copies of a line are folded before it turns into one row per column.
    per_line = raw.groupBy("src_file", "src_row").agg(F.any_value(F.struct(*columns)).alias("_line")).select("_line.*")
    return (per_line.unpivot([], list(columns), "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_lines"))
            .withColumn("is_missing", is_missing(F.col("value"))))


def repeated_samples(raw: DataFrame) -> DataFrame:
    """Samples exported on two or more distinct lines: how many lines and
    files, how many distinct contents (raw text of the fifteen fields, null
    equal to null), and the first and last file in line order."""
    check_fields(raw)
    rows = raw.where(F.col("sample").isNotNull())
    content = F.struct(*[F.col(f) for f in S.SHEET_FIELDS])
    per_line = rows.groupBy("sample", "src_file", "src_row").agg(
        F.any_value(content).alias("_content"), F.any_value("file_time").alias("file_time"))
    per_sample = per_line.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("src_file").alias("n_files"),
        F.count_distinct("_content").alias("n_versions"),
        F.min_by("src_file", _order()).alias("first_file"),
        F.max_by("src_file", _order()).alias("last_file"))
    return per_sample.where(F.col("n_lines") >= 2)


def file_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows as stored, distinct lines, lines with a
    problem and distinct non-missing samples."""
    parsed = lines(raw)
    return parsed.groupBy("src_file").agg(
        F.max("file_time").alias("file_time"),
        F.sum("n_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("has_problem")).alias("n_bad_lines"),
        F.count_distinct("sample").alias("n_samples"))


def late_files(raw: DataFrame) -> DataFrame:
    """Files that landed after a file later in their folder's sequence
    (``src_file`` order): ``src_file, file_time, n_overtaken,
    max_gap_seconds``.

    The sheet is first reduced to one row per file. A suffix minimum of
    ``file_time`` in sequence order finds the late files and their largest
    gap; only those files are then paired with the files after them to count
    the overtaking ones, so the pairing is bounded by late files times files
    per folder rather than by all pairs.
    """
    check_fields(raw)
    files = (raw.groupBy("src_file").agg(F.max("file_time").alias("file_time"))
             .withColumn("folder", F.regexp_extract("src_file", r"^(.*)/[^/]*$", 1)))
    after = Window.partitionBy("folder").orderBy("src_file").rowsBetween(1, Window.unboundedFollowing)
    flagged = files.withColumn("_min_after", F.min("file_time").over(after))
    late = flagged.where(F.col("file_time") > F.col("_min_after"))
    later = files.select(F.col("folder").alias("_folder"), F.col("src_file").alias("_file"),
                         F.col("file_time").alias("_time"))
    pairs = late.join(later, (F.col("folder") == F.col("_folder")) & (F.col("_file") > F.col("src_file"))
                      & (F.col("_time") < F.col("file_time")))
    gap = F.unix_micros("file_time") - F.unix_micros("_min_after")
    return (pairs.groupBy("src_file", "file_time", "_min_after").agg(F.count(F.lit(1)).alias("n_overtaken"))
            .select("src_file", "file_time", "n_overtaken",
                    F.floor(gap / F.lit(1_000_000)).cast("long").alias("max_gap_seconds")))


def sample_changes(raw: DataFrame, stored_samples: DataFrame) -> DataFrame:
    """Each sample's latest valid sheet line against the stored samples row:
    ``change`` is ``insert`` (sheet only), ``absent`` (stored only),
    ``update`` or ``same``; ``changed_columns`` lists the differing columns
    (null-safe, exact)."""
    latest = _latest_samples(raw)
    sheet = latest.select(*[F.col(c).alias(f"_s_{c}") if c != "sample_id" else F.col(c)
                            for c in SAMPLE_COLUMNS], F.lit(True).alias("_in_sheet"))
    stored = stored_samples.select(*SAMPLE_COLUMNS).withColumn("_in_store", F.lit(True))
    both = sheet.join(stored, "sample_id", "full")
    diff = F.array_compact(F.array(*[F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(c)), F.lit(c))
                                     for c in COMPARED_SAMPLE_COLUMNS]))
    change = (F.when(F.col("_in_store").isNull(), F.lit("insert"))
              .when(F.col("_in_sheet").isNull(), F.lit("absent"))
              .when(F.size(diff) > 0, F.lit("update")).otherwise(F.lit("same")))
    return both.select("sample_id", change.alias("change"),
                       F.when(change == "update", diff).otherwise(F.array().cast("array<string>"))
                       .alias("changed_columns"))


def _latest_samples(raw: DataFrame) -> DataFrame:
    latest = latest_valid_lines(raw)
    return latest.select(F.col("sample").alias("sample_id"), F.col("subject").alias("patient_id"),
                         "sample_type", "treatment", "response", "time_from_treatment_start")


def built_tables(raw: DataFrame, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four tables a load derives from every line of the sheet, problems
    included; counts carry their fresh-load ids. ``parsed`` overrides the
    parsed lines."""
    parsed = parsed if parsed is not None else lines(raw)
    return {
        "projects": distinct_projects(parsed),
        "patients": dedup_patients(raw, parsed),
        "samples": project_samples(raw, parsed).drop("src_file", "src_row"),
        "cell_counts": cell_count_ids(raw, parsed),
    }


def sheet_key_checks(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Repeated keys among the tables built from the sheet. Projects and
    patients are built by grouping on their key and cannot repeat one, so
    only sample ids are counted."""
    rows = parsed if parsed is not None else lines(raw)
    per_sample = (rows.where(F.col("sample").isNotNull()).groupBy("sample")
                  .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))
    return per_sample.select(F.lit("samples").alias("table_name"), F.lit("sample_id").alias("column_name"),
                             F.col("sample").alias("key"), "n_rows")


def sheet_null_checks(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Nulls in the required columns of the tables built from the sheet.

    Only rows with a null are grouped by line, and only subjects with a line
    that lacks its project are reduced to their first line, so a task's memory
    depends on what is missing and not on the size of the sheet."""
    rows = parsed if parsed is not None else parsed_rows(raw)
    nulls = {"s_sample": F.col("sample").isNull().cast("long"), "s_subject": F.col("subject").isNull().cast("long"),
             "c_count": sum(F.col(p).isNull().cast("long") for p in S.POPULATIONS)}
    per_line = (rows.select("src_file", "src_row", *[n.alias(name) for name, n in nulls.items()])
                .where(sum(F.col(name) for name in nulls) > 0)
                .groupBy("src_file", "src_row").agg(*[F.max(name).alias(name) for name in nulls]))
    agg = per_line.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in nulls])
    unplaced = rows.where(F.col("project").isNull() & F.col("subject").isNotNull()).select("subject").distinct()
    patients = (dedup_patients(raw, rows.join(unplaced, "subject", "left_semi"))
                .agg(F.count_if(F.col("project_id").isNull()).alias("p_project")))
    # Two one-row aggregates, joined on a constant key.
    rows = agg.withColumn("_one", F.lit(0)).join(F.broadcast(patients.withColumn("_one", F.lit(0))), "_one")
    entries = [
        ("projects", "project_id", F.lit(0)),
        ("patients", "patient_id", F.lit(0)),
        ("patients", "project_id", F.col("p_project")),
        ("samples", "sample_id", F.col("s_sample")),
        ("samples", "patient_id", F.col("s_subject")),
        ("cell_counts", "sample_id", F.col("s_sample") * len(S.POPULATIONS)),
        ("cell_counts", "population", F.lit(0)),
        ("cell_counts", "count", F.col("c_count")),
    ]
    arr = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             v.cast("long").alias("n_rows")) for t, c, v in entries])
    return rows.select(F.inline(arr))


def sheet_foreign_key_checks(raw: DataFrame, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Child rows of the built tables whose parent key is absent, per
    missing key."""
    t = tables or built_tables(raw)
    return (orphans(t["patients"], "project_id", t["projects"], "project_id", "patients")
            .unionByName(orphans(t["samples"], "patient_id", t["patients"], "patient_id", "samples"))
            .unionByName(orphans(t["cell_counts"], "sample_id", t["samples"], "sample_id", "cell_counts")))



def approx_patients_per_project(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per non-missing project text: the exact number of distinct lines and
    a HyperLogLog++ estimate of its distinct non-missing subjects, whose
    relative standard deviation is ``relative_sd``. The sketch is merged
    across tasks, so a project holding a large share of the lines costs no
    more memory than a small one."""
    rows = parsed_rows(raw).where(F.col("project").isNotNull())
    per_line = rows.groupBy("project", "src_file", "src_row").agg(F.any_value("subject").alias("subject"))
    return per_line.groupBy("project").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("subject", relative_sd).cast("double").alias("n_patients_est"))
