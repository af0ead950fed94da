"""Declared schemas and the trial's fixed vocabulary.

Everything a job needs to agree on lives here: the five measured cell
populations, the tokens a CSV export uses for "no value", the column layout
of the wide sample sheet, the four stored tables, and the default cohort of
the responder analysis.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The cell populations of a panel, in panel order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Field texts that a CSV reader treats as a missing value (exact, case-sensitive;
# lower-case "none" is an ordinary value).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The fifteen fields of a sheet line, in export order.
SHEET_FIELDS = (
    "project", "subject", "condition", "age", "sex", "treatment", "response",
    "sample", "sample_type", "time_from_treatment_start",
) + POPULATIONS

# Fields that hold whole numbers, in export order.
SHEET_INTEGER_FIELDS = ("age", "time_from_treatment_start") + POPULATIONS

# Fields that hold free text.
SHEET_TEXT_FIELDS = tuple(f for f in SHEET_FIELDS if f not in SHEET_INTEGER_FIELDS)

# Fields without which a line cannot be loaded.
SHEET_REQUIRED_FIELDS = ("project", "subject", "sample") + POPULATIONS

# Lineage columns every sheet row carries.
SHEET_LINEAGE = ("src_file", "src_row", "file_time")

# Order in which sheet lines are read: landing time, then file, then line.
LINE_ORDER = ("file_time", "src_file", "src_row")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Every field is nullable: not-null rules are checked by the quality
    # operators, which report violations instead of failing a write.
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROJECTS = _struct(("project_id", T.StringType()))
PATIENTS = _struct(
    ("patient_id", T.StringType()),
    ("project_id", T.StringType()),
    ("age", T.LongType()),
    ("sex", T.StringType()),
    ("indication", T.StringType()),
)
SAMPLES = _struct(
    ("sample_id", T.StringType()),
    ("patient_id", T.StringType()),
    ("sample_type", T.StringType()),
    ("treatment", T.StringType()),
    ("response", T.StringType()),
    ("time_from_treatment_start", T.LongType()),
)
CELL_COUNTS = _struct(
    ("id", T.LongType()),
    ("sample_id", T.StringType()),
    ("population", T.StringType()),
    ("count", T.LongType()),
)

# The stored tables in load order (parents first).
TABLES = {
    "projects": PROJECTS,
    "patients": PATIENTS,
    "samples": SAMPLES,
    "cell_counts": CELL_COUNTS,
}

# Primary key of each stored table.
PRIMARY_KEYS = {
    "projects": "project_id",
    "patients": "patient_id",
    "samples": "sample_id",
    "cell_counts": "id",
}

# Columns the stored schema declares NOT NULL (keys included).
REQUIRED_COLUMNS = (
    ("projects", "project_id"),
    ("patients", "patient_id"),
    ("patients", "project_id"),
    ("samples", "sample_id"),
    ("samples", "patient_id"),
    ("cell_counts", "sample_id"),
    ("cell_counts", "population"),
    ("cell_counts", "count"),
)

# (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("patients", "project_id", "projects", "project_id"),
    ("samples", "patient_id", "patients", "patient_id"),
    ("cell_counts", "sample_id", "samples", "sample_id"),
)

# Instrument count records.
COUNT_FEED = _struct(
    ("record_id", T.LongType()),
    ("sample_id", T.StringType()),
    ("population", T.StringType()),
    ("count", T.LongType()),
    ("instrument", T.StringType()),
    ("recorded_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
)

# The default cohort of the responder analysis.
COHORT_INDICATION = "melanoma"
COHORT_TREATMENT = "miraclib"
COHORT_SAMPLE_TYPE = "PBMC"
BASELINE_TIME = 0
RESPONDER = "yes"
NON_RESPONDER = "no"
ALPHA = 0.05

# The indication of donors without a disease.
HEALTHY = "healthy"
