"""Export files, number parsing and exact percentages on small made-up input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immunotally.functions.arith import exact_percentage
from immunotally.functions.parsing import whole_number
from immunotally.operators.frequency import likely_matches
from immunotally.plans import trial
from immunotally.schema import SHEET_FIELDS
from immunotally.sources.sheet import read_sheet_csv, scan_exports

ROW = dict(zip(SHEET_FIELDS, ["p1", "sub1", "melanoma", "44", "F", "miraclib", "yes", "s1", "PBMC", "0", "1", "2", "3", "4", "5"]))


def _write(path, fields, rows, end="\n", start=""):
    path.write_text(start + end.join(",".join(r) for r in [fields, *rows]) + end, newline="")


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    fields = list(SHEET_FIELDS)
    _write(tmp_path / "a.csv", fields, [[ROW[f] for f in fields]])
    turned = [*reversed(fields), "comment"]
    # made up: a byte-order mark, CRLF, a quoted line break, a doubled quote and a short record
    odd = [{**ROW, "condition": '"skin,\r\n ""late"""'}[f] if f != "comment" else "x" for f in turned]
    _write(tmp_path / "b.csv", turned, [odd, [], [ROW[f] for f in turned[:3]]], "\r\n", "﻿")
    rows = {(r.src_file.rsplit("/", 1)[1], r.src_row): r for r in scan_exports(read_sheet_csv(spark, str(tmp_path))).collect()}
    assert set(rows) == {("a.csv", 1), ("b.csv", 1), ("b.csv", 2)}
    assert rows["a.csv", 1].project == rows["b.csv", 1].project == "p1" and rows["b.csv", 1].b_cell == 1
    assert rows["b.csv", 1].condition == 'skin,\r\n "late"'
    assert rows["b.csv", 2].monocyte == 5 and rows["b.csv", 2].project is None


def test_long_fields_and_odd_file_names(spark, tmp_path):
    fields, long = list(SHEET_FIELDS), 'x, ""y""\n' * 100_000
    _write(tmp_path / "a [1]+{b}%20*.csv", fields, [[{**ROW, "condition": f'"{long}"'}[f] for f in fields], [ROW[f] for f in fields]])
    first, second = read_sheet_csv(spark, str(tmp_path)).orderBy("src_row").collect()
    assert first.condition == long.replace('""', '"') and second.sample == "s1" and first.src_file.endswith("/a [1]+{b}%20*.csv")


@pytest.mark.parametrize("fields, row, said", [(SHEET_FIELDS[1:], SHEET_FIELDS[1:], "c.csv lacks column.*project"),
                                               (SHEET_FIELDS, (*SHEET_FIELDS, "x"), "c.csv, record 1: 16 fields")])
def test_a_broken_file_fails_with_its_name(spark, tmp_path, fields, row, said):
    _write(tmp_path / "c.csv", fields, [row])
    with pytest.raises(Exception, match=said):
        read_sheet_csv(spark, str(tmp_path)).collect()


def test_whole_numbers_keep_every_digit(spark):
    cases = {"7": 7, "7.0": 7, "7.0000000000000000001": None, "7\n": None, "1e4": 10000, " -12 ": -12, "1.55e1": None,
             "12.50e1": 125, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, ".": None, "70e-1": 7}
    value, bad = whole_number(F.col("c"))
    got = spark.createDataFrame([(c,) for c in cases], "c string").select("c", value.alias("v"), bad.alias("b")).collect()
    assert {r.c: r.v for r in got} == cases and all(r.b == (r.v is None) for r in got)


def test_totals_take_one_shuffle_and_large_counts(spark):
    counts = spark.createDataFrame([(1, "s", "b_cell", 10**15), (2, "s", "nk_cell", 3 * 10**15)],
                                   "id long, sample_id string, population string, count long")
    out = trial.frequency_summary(counts)
    assert [r.percentage for r in out.orderBy("id").collect()] == [25.0, 75.0]
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    share = spark.createDataFrame([(201, 20000), (1, 0)], "a long, b long").select(exact_percentage(F.col("a"), F.col("b")).alias("p"))
    assert [r.p for r in share.collect()] == [1.01, None]


def test_a_sample_stored_twice_keeps_its_total(spark):
    counts = spark.createDataFrame([(1, "s", "b_cell", 1), (2, "s", "nk_cell", 3)],
                                   "id long, sample_id string, population string, count long")
    sample = ("s", "p", "PBMC", "miraclib", "yes", 0)
    samples = spark.createDataFrame([sample, sample], "sample_id string, patient_id string, sample_type string, "
                                    "treatment string, response string, time_from_treatment_start long")
    patients = spark.createDataFrame([("p", "prj", 40, "F", "melanoma")],
                                     "patient_id string, project_id string, age long, sex string, indication string")
    got = trial.annotated_frequencies(counts, samples, patients)
    assert {(r.id, r.total_count, r.percentage) for r in got.collect()} == {(1, 4, 25.0), (2, 4, 75.0)}


def test_counts_of_other_samples_are_not_shuffled(spark):
    counts = spark.range(5000).selectExpr("id", "concat('s', id div 5) as sample_id", "concat('p', id % 5) as population", "id as count")
    samples = spark.range(1000).selectExpr("concat('s', id) as sample_id", "'p' as patient_id", "'PBMC' as sample_type", "'miraclib' as treatment",
                                           "if(id % 100 = 0, 'yes', null) as response", "0L as time_from_treatment_start")
    patients = spark.createDataFrame([("p", "prj", 40, "F", "melanoma")],
                                     "patient_id string, project_id string, age long, sex string, indication string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        cohort = trial.response_cohort(counts, samples, patients)
        plan = cohort._jdf.queryExecution().executedPlan().toString()
        rows = cohort.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert {r.sample_id for r in rows} == {f"s{i}" for i in range(0, 1000, 100)} and len(rows) == 50
    assert all(r.total_count == 25 * int(r.sample_id[1:]) + 10 for r in rows)
    kept = likely_matches(counts, samples.where("response = 'yes'"), "sample_id")
    assert kept.count() < 100
