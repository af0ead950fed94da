"""The batch analysis runs: each computes its results once, writes them to an
output folder and returns the main result read back from what was written.

* :func:`export_frequency_summary` writes the per-sample percentages as a
  CSV folder (header, no index column), replaced on every run.
* :func:`responder_comparison` writes the cohort's box statistics, outliers
  and per-population tests, and returns the significance labels.
* :func:`baseline_breakdown` writes the baseline counts by project, response
  and sex, and returns the baseline subset.
* :func:`load_and_analyse` loads the sheet into a store, then runs the three
  analyses on the new tables.

Intermediate results read more than once (the cohort, the baseline subset)
are checkpointed to the session's checkpoint folder, which cuts their
lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunotally.plans import trial as tr
from immunotally.plans.load import quarantine_load
from immunotally.sources.csv import write_csv_folder
from immunotally.sources.tables import read_table
from immunotally.workspace import checkpointed

SUMMARY_EXPORT_COLUMNS = ("sample_id", "population", "count", "total_count", "percentage")
BREAKDOWNS = (("baseline_by_project", "project_id"), ("baseline_by_response", "response"),
              ("baseline_by_sex", "sex"))


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def export_frequency_summary(counts: DataFrame, out: str) -> DataFrame:
    """Write the frequency summary (without the count id) to ``out`` as CSV
    and return it."""
    summary = tr.frequency_summary(counts).select(*SUMMARY_EXPORT_COLUMNS)
    write_csv_folder(summary, out)
    return summary


def responder_comparison(counts: DataFrame, samples: DataFrame, patients: DataFrame, out: str) -> DataFrame:
    """Write ``boxplot_stats``, ``boxplot_outliers`` and ``mann_whitney_u``
    (n1, n2, u, p and method per population) under ``out`` and return the
    significance label per population."""
    spark = counts.sparkSession
    cohort = checkpointed(tr.response_cohort(counts, samples, patients))
    stats = tr.cohort_box_stats(cohort)
    stats.write.mode("overwrite").parquet(_path(out, "boxplot_stats"))
    stats = spark.read.parquet(_path(out, "boxplot_stats"))
    tr.cohort_box_outliers(cohort, stats).write.mode("overwrite").parquet(_path(out, "boxplot_outliers"))
    tests = tr.responder_tests(tr.response_arms(cohort), spark)
    tests.write.mode("overwrite").parquet(_path(out, "mann_whitney_u"))
    return tr.significance(spark.read.parquet(_path(out, "mann_whitney_u")))


def baseline_breakdown(samples: DataFrame, patients: DataFrame, out: str) -> DataFrame:
    """Write the baseline subset and its counts by project, response and sex
    (each sorted by count, largest first) under ``out``; return the subset."""
    spark = samples.sparkSession
    baseline = tr.baseline_subset(samples, patients)
    baseline.write.mode("overwrite").parquet(_path(out, "baseline_subset"))
    baseline = spark.read.parquet(_path(out, "baseline_subset"))
    for name, column in BREAKDOWNS:
        tr.breakdown(baseline, column).write.mode("overwrite").parquet(_path(out, name))
    return baseline


def read_breakdown(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A breakdown written by :func:`baseline_breakdown`, largest first."""
    df = spark.read.parquet(_path(out, name))
    return df.orderBy(F.col("count").desc(), *[F.col(c) for c in df.columns if c != "count"])


def analyse_store(counts: DataFrame, samples: DataFrame, patients: DataFrame, out: str) -> DataFrame:
    """The three analyses on one set of stored tables: the summary export
    (``out/frequency_summary``), the responder comparison and the baseline
    breakdown. Returns the significance labels. It reads only the tables, so
    it can be rerun without loading again."""
    export_frequency_summary(counts, _path(out, "frequency_summary"))
    report = responder_comparison(counts, samples, patients, out)
    baseline_breakdown(samples, patients, out)
    return report


def load_and_analyse(raw: DataFrame, store: str, out: str) -> DataFrame:
    """Load the sheet into ``store`` (quarantining invalid lines, latest
    valid line per sample), then analyse the new tables into ``out``. The
    load's row counts are computed before the analysis starts, so the
    analysis only sees finished tables."""
    spark = raw.sparkSession
    quarantine_load(raw, store).collect()
    counts, samples, patients = (read_table(spark, store, n) for n in ("cell_counts", "samples", "patients"))
    return analyse_store(counts, samples, patients, out)
