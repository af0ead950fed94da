"""The batch runs: what they write reads back as the rows of the jobs they
stand for."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from immunotally import jobs
from immunotally.plans import batch as bt
from immunotally.sources.csv import read_csv_folder
from immunotally.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows

SUMMARY = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("population", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("total_count", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])


@pytest.fixture(params=["sf0.01", "odd"])
def store(request, data_dir):
    """The medium tables, and the small copy with nulls and repeated rows
    and keys when it is present beside them."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no table folder " + request.param)
    return path


def test_summary_export_round_trips(spark, store, scratch):
    counts = read_table(spark, store, "cell_counts")
    out = f"{scratch}/summary"
    written = bt.export_frequency_summary(counts, out)
    back = read_csv_folder(spark, out, SUMMARY)
    assert back.columns == written.columns
    assert_same_rows(spark_rows(back), spark_rows(written))


def test_responder_comparison_writes_the_side_outputs(spark, store, scratch):
    out = f"{scratch}/responders"
    counts, samples, patients = (read_table(spark, store, n) for n in ("cell_counts", "samples", "patients"))
    report = bt.responder_comparison(counts, samples, patients, out)
    assert_same_rows(spark_rows(report), spark_rows(jobs.significance_report(spark, store)))
    for name, job in (("boxplot_stats", jobs.boxplot_stats), ("boxplot_outliers", jobs.boxplot_outliers),
                      ("mann_whitney_u", jobs.mann_whitney_u)):
        assert_same_rows(spark_rows(spark.read.parquet(f"{out}/{name}")), spark_rows(job(spark, store)))


def test_baseline_breakdown_writes_ordered_counts(spark, store, scratch):
    out = f"{scratch}/baseline"
    samples, patients = (read_table(spark, store, n) for n in ("samples", "patients"))
    subset = bt.baseline_breakdown(samples, patients, out)
    assert_same_rows(spark_rows(subset), spark_rows(jobs.baseline_subset(spark, store)))
    for name, job in (("baseline_by_project", jobs.baseline_by_project),
                      ("baseline_by_response", jobs.baseline_by_response),
                      ("baseline_by_sex", jobs.baseline_by_sex)):
        assert spark_rows(bt.read_breakdown(spark, out, name)) == spark_rows(job(spark, store))
