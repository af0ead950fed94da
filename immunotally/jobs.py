"""Ready-to-run jobs: each takes a Spark session and the folder of a store
(one ``<name>.parquet`` table per name: ``sample_sheet``, ``projects``,
``patients``, ``samples``, ``cell_counts``, ``count_feed``) and returns the
job's result as a lazy DataFrame.

Jobs that write (loads, merges, exports, stream sinks) write under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
shared storage; see :func:`immunotally.workspace.scratch_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.operators.quality import duplicate_keys, null_counts, orphans, row_counts
from immunotally.operators.frequency import with_percentage
from immunotally.plans import batch as bt
from immunotally.plans import cleaning as cl
from immunotally.plans import interim
from immunotally.plans import load as ld
from immunotally.plans import permutation
from immunotally.plans import sheet as sh
from immunotally.plans import trial as tr
from immunotally.sources.tables import copy_tables, read_table, register_views, table_path, write_table
from immunotally.streaming import feed as fd
from immunotally.streaming.sheet_files import store_row_counts, stream_sheet_load
from immunotally.workspace import scratch_folder


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, root, "cell_counts"), _t(spark, root, "samples"), _t(spark, root, "patients")


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "sample_sheet")


# --- stored tables: joins and frequencies -------------------------------------

def join_samples_patients(spark: SparkSession, root: str) -> DataFrame:
    """Stored samples with their patient's attributes."""
    return tr.join_samples_patients(_t(spark, root, "samples"), _t(spark, root, "patients"))


def join_counts_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts with their sample's and patient's attributes."""
    return tr.join_counts_metadata(*_stored(spark, root))


def sample_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each count row with its sample's total."""
    return tr.sample_totals(_t(spark, root, "cell_counts"))


def frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each count row's exact percentage of its sample's total."""
    return tr.frequency_summary(_t(spark, root, "cell_counts"))


def annotated_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The frequency summary with treatment, response, sample type and
    indication, for counts whose sample and patient are stored."""
    return tr.annotated_frequencies(*_stored(spark, root))


def frequency_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample with the five populations' percentages."""
    return tr.frequency_wide(_t(spark, root, "cell_counts"))


# The dashboard's base query in Spark SQL over the stored tables by name: each
# count's exact percentage of its sample's total, rounded half up to two
# decimals in integer arithmetic, with sample and patient attributes.
DASHBOARD_QUERY = """
WITH counted AS (
  SELECT id, sample_id, population, count, SUM(count) OVER (PARTITION BY sample_id) AS total_count FROM cell_counts)
SELECT c.id, c.sample_id, c.population, c.count, c.total_count,
       CASE WHEN c.total_count = 0 THEN NULL
            ELSE sign(c.count) * sign(c.total_count)
                 * ((20000 * CAST(abs(c.count) AS DECIMAL(20, 0)) + abs(c.total_count))
                    div (2 * CAST(abs(c.total_count) AS DECIMAL(20, 0)))) / 100.0D
       END AS percentage,
       s.treatment, s.response, s.sample_type, p.indication
FROM counted c
JOIN samples s ON c.sample_id = s.sample_id
JOIN patients p ON s.patient_id = p.patient_id
"""


def table_query(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's base query run with ``spark.sql`` on the stored
    tables, registered as views under their names."""
    register_views(spark, root, ("cell_counts", "samples", "patients"))
    return spark.sql(DASHBOARD_QUERY)


# --- cohorts and breakdowns ---------------------------------------------------

def response_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Frequency rows of the responder cohort, all time points."""
    return tr.response_cohort(*_stored(spark, root))


def response_arms(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's responder and non-responder rows per population."""
    return tr.response_arms(response_cohort(spark, root))


def baseline_subset(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples of the cohort definition, null responses kept."""
    return tr.baseline_subset(_t(spark, root, "samples"), _t(spark, root, "patients"))


def baseline_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples per project, largest first."""
    return tr.breakdown(baseline_subset(spark, root), "project_id")


def baseline_by_response(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples per response, largest first."""
    return tr.breakdown(baseline_subset(spark, root), "response")


def baseline_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples per sex, largest first."""
    return tr.breakdown(baseline_subset(spark, root), "sex")


def baseline_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples and distinct patients per project, response and sex."""
    return tr.baseline_patient_counts(baseline_subset(spark, root))


def change_from_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each later cohort percentage against the patient's own baseline."""
    return tr.change_from_baseline(*_stored(spark, root))


def response_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Every baseline sample's probability of a response."""
    return tr.response_prediction(*_stored(spark, root))


def cohort_sizes_by_timepoint(spark: SparkSession, root: str) -> DataFrame:
    """Cohort samples and patients per time point and response."""
    return tr.cohort_sizes_by_timepoint(response_cohort(spark, root), _t(spark, root, "samples"))


# --- statistics ----------------------------------------------------------------

def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the cohort per population and response."""
    return tr.cohort_box_stats(response_cohort(spark, root))


def boxplot_stats_by_timepoint(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per time point, population and response."""
    cohort = tr.with_sample_attributes(response_cohort(spark, root), _t(spark, root, "samples"),
                                       ["time_from_treatment_start"])
    return tr.cohort_box_stats(cohort, by=["time_from_treatment_start"])


def boxplot_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows beyond the whiskers of their group."""
    return tr.cohort_box_outliers(response_cohort(spark, root))


def approx_boxplot_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of the cohort per population and response."""
    return tr.cohort_approx_quartiles(response_cohort(spark, root))


def approx_population_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median percentage per population over all counts."""
    return tr.approx_population_medians(frequency_summary(spark, root))


def mann_whitney_u(spark: SparkSession, root: str) -> DataFrame:
    """Responder rank test per population."""
    return tr.responder_tests(response_arms(spark, root), spark)


def mann_whitney_u_complete(spark: SparkSession, root: str) -> DataFrame:
    """Responder rank test per population, undefined percentages left out."""
    return tr.responder_tests(response_arms(spark, root), spark, complete=True)


def significance_report(spark: SparkSession, root: str) -> DataFrame:
    """Significance label and rounded p-value per population."""
    return tr.significance(mann_whitney_u(spark, root))


def response_test_by_timepoint(spark: SparkSession, root: str) -> DataFrame:
    """The responder test at each time point."""
    arms = tr.with_sample_attributes(response_arms(spark, root), _t(spark, root, "samples"),
                                     ["time_from_treatment_start"])
    return tr.responder_tests(arms, spark, by=["time_from_treatment_start"])


def response_test_by_project(spark: SparkSession, root: str) -> DataFrame:
    """The responder test within each project."""
    arms = tr.with_project(response_arms(spark, root), _t(spark, root, "samples"), _t(spark, root, "patients"))
    return tr.responder_tests(arms, spark, by=["project_id"])


def interim_analyses(spark: SparkSession, root: str) -> DataFrame:
    """The responder test as it stood at the end of every month of deliveries."""
    return interim.interim_analyses(_sheet(spark, root))


def responder_permutation_test(spark: SparkSession, root: str) -> DataFrame:
    """Responders against non-responders with each patient counting once, by
    reshuffling the responses, also over all populations together."""
    return permutation.permutation_test(response_arms(spark, root), _t(spark, root, "samples"))


def healthy_reference_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's percentages placed among those of healthy donors."""
    return tr.reference_ranges(annotated_frequencies(spark, root))


def cell_count_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of the raw cell numbers per population."""
    return tr.cell_count_ranges(_t(spark, root, "cell_counts"))


# --- stored-table profiles and checks ------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored table."""
    return row_counts([(n, _t(spark, root, n)) for n in S.TABLES])


def zero_total_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stored samples whose counts sum to zero."""
    return tr.zero_total_samples(_t(spark, root, "cell_counts"))


def population_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Populations present in the stored counts with their totals."""
    return tr.population_catalog(_t(spark, root, "cell_counts"))


def incomplete_panels(spark: SparkSession, root: str) -> DataFrame:
    """Stored samples with a missing or repeated population."""
    return tr.incomplete_panels(_t(spark, root, "cell_counts"))


def patient_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples and sampled time points per stored patient."""
    return tr.patient_sample_counts(_t(spark, root, "samples"))


def project_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Patients, samples and baseline samples per project."""
    return tr.project_enrolment(_t(spark, root, "projects"), _t(spark, root, "patients"), _t(spark, root, "samples"))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in the stored tables and in the tables built from the
    sheet."""
    stored = None
    for name, key in S.PRIMARY_KEYS.items():
        part = duplicate_keys(_t(spark, root, name), key, name)
        stored = part if stored is None else stored.unionByName(part)
    stored = stored.select(F.lit("stored").alias("source"), "*")
    sheet = sh.sheet_key_checks(_sheet(spark, root)).select(F.lit("sheet").alias("source"), "*")
    return stored.unionByName(sheet)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in required columns, stored tables and tables built from the
    sheet, one row per column and side."""
    stored = None
    by_table: dict[str, list[str]] = {}
    for table, column in S.REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        part = null_counts(_t(spark, root, table), columns, table)
        stored = part if stored is None else stored.unionByName(part)
    stored = stored.select(F.lit("stored").alias("source"), "*")
    sheet = sh.sheet_null_checks(_sheet(spark, root)).select(F.lit("sheet").alias("source"), "*")
    return stored.unionByName(sheet)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored child rows whose parent key is absent."""
    out = None
    for child, ckey, parent, pkey in S.FOREIGN_KEYS:
        part = orphans(_t(spark, root, child), ckey, _t(spark, root, parent), pkey, child)
        out = part if out is None else out.unionByName(part)
    return out


# --- the sample sheet ------------------------------------------------------------

def sheet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The sheet's lines with typed columns and unparsable fields flagged."""
    return sh.scan_sheet(_sheet(spark, root))


def sheet_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet field that breaks the load."""
    return sh.bad_values(_sheet(spark, root))


def distinct_projects(spark: SparkSession, root: str) -> DataFrame:
    """The projects table derived from the sheet."""
    return sh.distinct_projects(_sheet(spark, root))


def dedup_patients(spark: SparkSession, root: str) -> DataFrame:
    """The patients table derived from the sheet, first line per subject."""
    return sh.dedup_patients(_sheet(spark, root))


def patient_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects whose sheet lines disagree on a patient attribute."""
    return sh.patient_conflicts(_sheet(spark, root))


def project_samples(spark: SparkSession, root: str) -> DataFrame:
    """One sample row per sheet line."""
    return sh.project_samples(_sheet(spark, root))


def unpivot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five long count rows per sheet line."""
    return sh.unpivot_counts(_sheet(spark, root))


def cell_count_ids(spark: SparkSession, root: str) -> DataFrame:
    """Long count rows with the ids a fresh load gives them."""
    return sh.cell_count_ids(_sheet(spark, root))


def sheet_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw values of the categorical sheet columns."""
    return sh.value_profile(_sheet(spark, root))


def sheet_repeated_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples exported on more than one line."""
    return sh.repeated_samples(_sheet(spark, root))


def sheet_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines, repeats, problems and samples per delivered file."""
    return sh.file_audit(_sheet(spark, root))


def sheet_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after a later file of their folder."""
    return sh.late_files(_sheet(spark, root))


def sheet_changes(spark: SparkSession, root: str) -> DataFrame:
    """Latest sheet version of each sample against the stored samples."""
    return sh.sample_changes(_sheet(spark, root), _t(spark, root, "samples"))


def sheet_harmonise(spark: SparkSession, root: str) -> DataFrame:
    """The sheet with one spelling for all variants of a value."""
    return cl.harmonise(_sheet(spark, root))


def lab_reconciliation(spark: SparkSession, root: str, exports: DataFrame) -> DataFrame:
    """The fields in which labs' export files, given as typed lines, disagree
    with the sites' sheet."""
    return cl.disagreements(exports, sheet_scan(spark, root))


def approx_patients_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and estimated distinct patients per sheet project."""
    return sh.approx_patients_per_project(_sheet(spark, root))


# --- the instrument count feed ---------------------------------------------------

def _feed_path(root: str) -> str:
    return table_path(root, "count_feed")


def count_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feed read as a stream, redelivered records removed (earliest
    arrival of each measurement kept); checkpoint and change log in a fresh
    scratch folder."""
    return fd.stream_first_arrivals(spark, _feed_path(root), scratch_folder(spark, "count_feed_dedup"))


def count_feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The feed read as a stream and reduced to the latest count per sample
    and population; the stored counts with those keys replaced are written
    beside the stream's checkpoint."""
    folder = scratch_folder(spark, "count_feed_stream_upsert")
    latest = fd.stream_latest_counts(spark, _feed_path(root), folder)
    updated = fd.apply_latest_counts(_t(spark, root, "cell_counts"), latest)
    write_table(updated, f"{folder}/store", "cell_counts", S.CELL_COUNTS, mode="overwrite")
    return latest


def panel_release(spark: SparkSession, root: str) -> DataFrame:
    """The feed read as a stream: when each sample's panel became complete, and
    its percentages at that moment."""
    return fd.stream_panel_releases(spark, _feed_path(root), scratch_folder(spark, "panel_release"))


def count_feed_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated records and cells per population and UTC hour."""
    return fd.hourly_counts(fd.first_arrivals(_t(spark, root, "count_feed")))


def count_feed_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived more than two hours after measurement."""
    return fd.late_records(_t(spark, root, "count_feed"))


def feed_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Percentages per sample and population from the latest feed counts."""
    latest = fd.latest_counts(_t(spark, root, "count_feed"))
    return with_percentage(latest.select("sample_id", "population", "count"), ["sample_id"], "count")


def feed_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Latest feed counts that differ from the stored counts."""
    return fd.count_mismatches(fd.latest_counts(_t(spark, root, "count_feed")), _t(spark, root, "cell_counts"))


# --- loads into a store ------------------------------------------------------------
#
# The given store is treated as read-only: each load works on a writable copy
# of the tables it reads, in a fresh scratch folder.

def _working_store(spark: SparkSession, root: str, job: str, names=tuple(S.TABLES)) -> str:
    store = f"{scratch_folder(spark, job)}/store"
    copy_tables(spark, root, store, names)
    return store


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """The samples table after appending one row per valid sheet line."""
    store = _working_store(spark, root, "table_append", ["samples"])
    return ld.append_samples(_sheet(spark, root), store)


def sheet_full_load(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing load of the whole sheet; returns the violations that
    refused it (none when the tables were replaced)."""
    store = _working_store(spark, root, "sheet_full_load")
    return ld.full_load(_sheet(spark, root), store)


def sheet_quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Quarantining load; rows per written table."""
    store = f"{scratch_folder(spark, 'sheet_quarantine_load')}/store"
    return ld.quarantine_load(_sheet(spark, root), store)


def sheet_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge of the sheet into a copy of the stored tables; rows, inserted
    and updated keys per table."""
    store = _working_store(spark, root, "sheet_merge_upsert")
    return ld.merge_load(_sheet(spark, root), store)


def sheet_merge_history(spark: SparkSession, root: str) -> DataFrame:
    """What each export file inserts and updates when the files are merged one
    after the other; recorded by the merge beside the tables it writes."""
    store = _working_store(spark, root, "sheet_merge_history")
    ld.merge_load(_sheet(spark, root), store, with_history=True)
    return ld.read_merge_history(spark, store)


def sheet_merge_checks(spark: SparkSession, root: str) -> DataFrame:
    """The broken keys and missing required values that a merge of the sheet
    leaves in the stored tables; recorded by the merge beside them."""
    store = _working_store(spark, root, "sheet_merge_checks")
    ld.merge_load(_sheet(spark, root), store, check_keys=True)
    return ld.read_key_violations(spark, store)


def sheet_file_stream_load(spark: SparkSession, root: str, landed: str) -> DataFrame:
    """Merge export files landed under ``landed`` into a copy of the stored
    tables as a file stream; final rows per table."""
    folder = scratch_folder(spark, "sheet_file_stream_load")
    store = f"{folder}/store"
    copy_tables(spark, root, store, S.TABLES)
    stream_sheet_load(spark, landed, store, f"{folder}/checkpoint")
    return store_row_counts(spark, store)


# --- batch runs -----------------------------------------------------------------

def frequency_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """The frequency summary, also written as a CSV folder."""
    out = f"{scratch_folder(spark, 'frequency_summary_export')}/frequency_summary"
    return bt.export_frequency_summary(_t(spark, root, "cell_counts"), out)


def responder_comparison_run(spark: SparkSession, root: str) -> DataFrame:
    """The responder analysis with its box statistics, outliers and tests
    written beside it; returns the significance labels."""
    out = scratch_folder(spark, "responder_comparison_run")
    return bt.responder_comparison(*_stored(spark, root), out)


def baseline_breakdown_run(spark: SparkSession, root: str) -> DataFrame:
    """The baseline subset, with its three breakdowns written beside it."""
    out = scratch_folder(spark, "baseline_breakdown_run")
    return bt.baseline_breakdown(_t(spark, root, "samples"), _t(spark, root, "patients"), out)


def load_and_analyse(spark: SparkSession, root: str) -> DataFrame:
    """Quarantining load of the sheet, then the summary export, responder
    comparison and baseline breakdown on the new tables."""
    folder = scratch_folder(spark, "load_and_analyse")
    return bt.load_and_analyse(_sheet(spark, root), f"{folder}/store", f"{folder}/results")
