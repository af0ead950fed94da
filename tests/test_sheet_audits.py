"""Audits and checks of a small made-up sheet and store, against rows worked
out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from immunotally import jobs
from immunotally import schema as S
from immunotally.sources.sheet import RAW_SHEET
from immunotally.sources.tables import write_table

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
COUNTS = ("10", "20", "30", "40", "50")


def _line(file, row, day, subject, age, response, sample, counts=COUNTS, project="prj1"):
    return (f"site/{file}.csv", row, T0 + dt.timedelta(days=day), project, subject, "melanoma", age, "F", "miraclib",
            response, sample, "PBMC", "0", *counts)


# Made up for the test: e1's first line is delivered twice, e2 lands after e3.
LINES = [
    _line("e1", 1, 0, "p1", "50", "yes", "s1"),
    _line("e1", 1, 0, "p1", "50", "yes", "s1"),
    _line("e1", 2, 0, "p1", "51", "yes", "s2"),
    _line("e2", 1, 9, "p2", "NA", None, "s3", ("abc", *COUNTS[1:])),
    _line("e2", 2, 9, None, "40", "no", "s4", project=None),
    _line("e3", 1, 5, "p1", "50", "no", "s1"),
    _line("e3", 2, 5, "p2", "60", " no", "s5"),
    _line("e3", 3, 5, "p3", "33", "no", "s6"),
    _line("e3", 4, 5, "p3", "33.0", "no", "s7"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A store whose keys are broken in every way that its checks report."""
    folder = str(tmp_path_factory.mktemp("audits"))
    write_table(spark.createDataFrame(LINES, RAW_SHEET), folder, "sample_sheet", None)
    rows = {
        "projects": [("prj1",), ("prj1",)],
        "patients": [("p1", "prj1", 50, "F", "melanoma"), ("p9", "lost", None, None, None), (None, None, 1, "M", "nsclc")],
        "samples": [("s1", "p1", "PBMC", "miraclib", "yes", 0), ("s8", "gone", "WB", None, None, 0), ("s8", None, "WB", None, None, 0)],
        "cell_counts": [(1, "s1", "b_cell", 10), (1, "s8", "b_cell", None), (2, "s0", "b_cell", 1), (3, "s0", None, 1), (4, None, "b_cell", 1)],
    }
    for name, values in rows.items():
        write_table(spark.createDataFrame(values, S.TABLES[name]), folder, name, S.TABLES[name])
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_scan_types_each_line_once(spark, root):
    got = {(r.src_file, r.src_row): r for r in jobs.sheet_scan(spark, root).collect()}
    assert len(got) == 8
    bad = got["site/e2.csv", 1]
    assert (bad.age, bad.b_cell, bad.cd8_t_cell, bad.bad_columns) == (None, None, 20, ["b_cell"])
    assert got["site/e3.csv", 2].response == " no"


def test_patient_conflicts_count_null_as_a_value(spark, root):
    assert _rows(jobs.patient_conflicts(spark, root)) == [("p1", 3, ["age"]), ("p2", 2, ["age"])]


def test_value_profile_counts_lines_once(spark, root):
    got = jobs.sheet_value_profile(spark, root)
    assert _rows(got.where("column_name = 'response'"), "value", "n_lines", "is_missing") == [
        (" no", 1, False), ("no", 4, False), ("yes", 2, False), (None, 1, True)]
    assert _rows(got.where("column_name = 'project'"), "value", "n_lines", "is_missing") == [("prj1", 7, False), (None, 1, True)]


def test_repeated_samples_and_files(spark, root):
    assert _rows(jobs.sheet_repeated_samples(spark, root), "sample", "n_lines", "n_files", "n_versions", "first_file", "last_file") == [
        ("s1", 2, 2, 2, "site/e1.csv", "site/e3.csv")]
    assert _rows(jobs.sheet_file_audit(spark, root), "src_file", "n_rows", "n_lines", "n_bad_lines", "n_samples") == [
        ("site/e1.csv", 3, 2, 0, 2), ("site/e2.csv", 2, 2, 2, 2), ("site/e3.csv", 4, 4, 0, 4)]
    assert _rows(jobs.sheet_late_files(spark, root), "src_file", "n_overtaken", "max_gap_seconds") == [("site/e2.csv", 1, 4 * 86400)]


def test_changes_and_append_against_the_stored_samples(spark, root):
    got = {r.sample_id: (r.change, r.changed_columns) for r in jobs.sheet_changes(spark, root).where("sample_id <> 's8'").collect()}
    assert got == {"s1": ("update", ["response"])} | {s: ("insert", []) for s in ("s2", "s5", "s6", "s7")}
    appended = jobs.table_append(spark, root)
    assert appended.columns == [f.name for f in S.SAMPLES]
    assert sorted(r.sample_id for r in appended.collect()) == ["s1", "s1", "s1", "s2", "s5", "s6", "s7", "s8", "s8"]


def test_checks_of_stored_and_built_tables(spark, root):
    assert _rows(jobs.check_primary_keys(spark, root)) == [
        ("sheet", "samples", "sample_id", "s1", 2), ("stored", "cell_counts", "id", "1", 2),
        ("stored", "projects", "project_id", "prj1", 2), ("stored", "samples", "sample_id", "s8", 2)]
    nulls = {tuple(r)[:3]: r.n_rows for r in jobs.check_not_null(spark, root).collect()}
    assert len(nulls) == 2 * len(S.REQUIRED_COLUMNS)
    assert {k: n for k, n in nulls.items() if n} == {
        ("stored", "patients", "patient_id"): 1, ("stored", "patients", "project_id"): 1, ("stored", "samples", "patient_id"): 1,
        ("stored", "cell_counts", "sample_id"): 1, ("stored", "cell_counts", "population"): 1, ("stored", "cell_counts", "count"): 1,
        ("sheet", "samples", "patient_id"): 1, ("sheet", "cell_counts", "count"): 1}
    assert _rows(jobs.check_foreign_keys(spark, root)) == [
        ("cell_counts", "sample_id", "s0", 2), ("patients", "project_id", "lost", 1), ("samples", "patient_id", "gone", 1)]


def test_null_checks_shuffle_only_lines_with_nulls(spark, tmp_path):
    """Complete lines of complete patients are left out before rows are grouped."""
    from immunotally.plans import sheet as sh

    # Made up for the test: 3000 complete lines, one of them twice, and one without a project.
    lines = [_line("big", i, 0, f"p{i}", "50", "yes", f"s{i}") for i in range(3000)] + [_line("big", 1, 0, "p1", "50", "yes", "s1")]
    raw = spark.createDataFrame([*lines, _line("big", 9999, 0, "q", "50", "yes", None, project=None)], RAW_SHEET)
    found = {(r.table_name, r.column_name): r.n_rows for r in sh.sheet_null_checks(raw).collect() if r.n_rows}
    assert found == {("patients", "project_id"): 1, ("samples", "sample_id"): 1, ("cell_counts", "sample_id"): 5}
    plan = sh.sheet_null_checks(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "raw_" not in plan
