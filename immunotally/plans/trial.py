"""Analyses of the stored trial tables: joins, per-sample frequencies, the
responder cohort, the baseline subset and their statistics.

Functions take the stored tables as DataFrames, so they run the same on a
store written by the loaders, on a snapshot, or on tables from a catalog.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.functions.arith import exact_percentage
from immunotally.operators.frequency import likely_matches, null_safe_join, value_counts, with_total
from immunotally.operators.stats import (
    approx_quartiles,
    box_outliers,
    box_stats,
    label_significance,
    mann_whitney,
)

SUMMARY_COLUMNS = ("id", "sample_id", "population", "count", "total_count", "percentage")
ANNOTATED_COLUMNS = SUMMARY_COLUMNS + ("treatment", "response", "sample_type", "indication")
BASELINE_COLUMNS = ("sample_id", "patient_id", "treatment", "response", "sample_type",
                    "time_from_treatment_start", "indication", "sex", "project_id")
ARM_COLUMNS = ("id", "sample_id", "population", "response", "percentage")


def populations(spark: SparkSession) -> DataFrame:
    """The five panel populations as a one-column table."""
    return spark.createDataFrame([(p,) for p in S.POPULATIONS], "population string")


# --- joins ------------------------------------------------------------------

def join_samples_patients(samples: DataFrame, patients: DataFrame) -> DataFrame:
    """Each sample with its patient's project, age, sex and indication (inner
    equi-join on patient_id)."""
    return samples.join(patients, "patient_id", "inner").select(
        "sample_id", "patient_id", "sample_type", "treatment", "response",
        "time_from_treatment_start", "project_id", "age", "sex", "indication")


def join_counts_metadata(counts: DataFrame, samples: DataFrame, patients: DataFrame) -> DataFrame:
    """Each count row with its sample's and patient's attributes. Samples are
    joined to patients first, the smaller join, and the result to the counts."""
    meta = join_samples_patients(samples, patients)
    return counts.join(meta, "sample_id", "inner").select(
        "id", "sample_id", "population", "count", "patient_id", "sample_type", "treatment",
        "response", "time_from_treatment_start", "project_id", "age", "sex", "indication")


# --- frequencies -----------------------------------------------------------

def sample_totals(counts: DataFrame) -> DataFrame:
    """``id, sample_id, total_count``: the sample's total on each count row."""
    return with_total(counts, ["sample_id"], "count").select("id", "sample_id", "total_count")


def frequency_summary(counts: DataFrame) -> DataFrame:
    """Every count row with its sample's total and its exact percentage of it
    (two decimals, half away from zero; null for a zero total). Orphan counts
    are kept: no join is needed."""
    return (with_total(counts, ["sample_id"], "count")
            .withColumn("percentage", exact_percentage(F.col("count"), F.col("total_count")))
            .select(*SUMMARY_COLUMNS))


def frequency_wide(counts: DataFrame) -> DataFrame:
    """One row per sample: its total and each panel population's percentage
    side by side (null when the population has no row or the total is 0).
    One grouped aggregate with conditional sums; rows of other populations
    count toward the total only."""
    aggs = [F.sum("count").alias("total_count")]
    aggs += [F.sum(F.when(F.col("population") == p, F.col("count"))).alias(f"_{p}") for p in S.POPULATIONS]
    wide = counts.groupBy("sample_id").agg(*aggs)
    return wide.select("sample_id", "total_count",
                       *[exact_percentage(F.col(f"_{p}"), F.col("total_count")).alias(p) for p in S.POPULATIONS])


def annotated_frequencies(counts: DataFrame, samples: DataFrame, patients: DataFrame) -> DataFrame:
    """The frequency summary of the count rows whose sample and patient exist,
    with treatment, response, sample type and indication."""
    meta = join_samples_patients(samples, patients).select(
        "sample_id", "treatment", "response", "sample_type", "indication")
    return _annotate(counts, meta)


def _annotate(counts: DataFrame, meta: DataFrame) -> DataFrame:
    # Most counts of other samples go first, before any shuffle. Totals come before
    # the attributes, so that a sample stored twice doesn't count its cells twice.
    own = likely_matches(counts, meta, "sample_id")
    return (with_total(own, ["sample_id"], "count").join(meta, "sample_id", "inner")
            .withColumn("percentage", exact_percentage(F.col("count"), F.col("total_count")))
            .select(*ANNOTATED_COLUMNS))


# --- cohorts ---------------------------------------------------------------

def cohort_samples(samples: DataFrame, patients: DataFrame,
                   indication: str = S.COHORT_INDICATION, treatment: str = S.COHORT_TREATMENT,
                   sample_type: str = S.COHORT_SAMPLE_TYPE) -> DataFrame:
    """Samples of the response cohort with their attributes: the indication's
    patients, the sample type, the treatment and a non-null response, at all
    time points. Matches are exact."""
    s = samples.where((F.col("sample_type") == sample_type) & (F.col("treatment") == treatment)
                      & F.col("response").isNotNull())
    p = patients.where(F.col("indication") == indication)
    return join_samples_patients(s, p)


def response_cohort(counts: DataFrame, samples: DataFrame, patients: DataFrame, **cohort) -> DataFrame:
    """Annotated frequency rows of the response cohort. A response other than
    the two arms stays in the cohort."""
    meta = cohort_samples(samples, patients, **cohort).select(
        "sample_id", "treatment", "response", "sample_type", "indication")
    return _annotate(counts, meta)


def response_arms(cohort: DataFrame, first: str = S.RESPONDER, second: str = S.NON_RESPONDER) -> DataFrame:
    """Cohort rows of the two arms and the panel populations; null
    percentages stay."""
    return (cohort.where(F.col("response").isin(first, second) & F.col("population").isin(*S.POPULATIONS))
            .select(*ARM_COLUMNS))


def baseline_subset(samples: DataFrame, patients: DataFrame,
                    indication: str = S.COHORT_INDICATION, treatment: str = S.COHORT_TREATMENT,
                    sample_type: str = S.COHORT_SAMPLE_TYPE, time: int = S.BASELINE_TIME) -> DataFrame:
    """Samples of the indication's patients with the sample type and
    treatment, taken at the baseline time. Null responses stay."""
    s = samples.where((F.col("sample_type") == sample_type) & (F.col("treatment") == treatment)
                      & (F.col("time_from_treatment_start") == time))
    p = patients.where(F.col("indication") == indication)
    return join_samples_patients(s, p).select(*BASELINE_COLUMNS)


def breakdown(baseline: DataFrame, column: str) -> DataFrame:
    """Baseline sample rows per non-null value of ``column``, largest first
    (a patient with two baseline samples counts twice)."""
    return value_counts(baseline, column)


def baseline_patient_counts(baseline: DataFrame, dimensions=("project_id", "response", "sex")) -> DataFrame:
    """Samples and distinct patients per value of each breakdown dimension."""
    long = baseline.select("patient_id", *dimensions).unpivot(
        ["patient_id"], list(dimensions), "dimension", "value")
    return (long.where(F.col("value").isNotNull()).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("patient_id").alias("n_patients")))


def with_sample_attributes(rows: DataFrame, samples: DataFrame, cols) -> DataFrame:
    """Add sample attributes to rows keyed by sample_id."""
    return rows.join(samples.select("sample_id", *cols), "sample_id", "inner")


def with_project(rows: DataFrame, samples: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's project to rows keyed by sample_id."""
    meta = samples.select("sample_id", "patient_id").join(patients.select("patient_id", "project_id"), "patient_id")
    return rows.join(meta.select("sample_id", "project_id"), "sample_id", "inner")


# --- statistics ------------------------------------------------------------

def responder_tests(arms: DataFrame, spark: SparkSession, by=(), complete: bool = False) -> DataFrame:
    """Mann-Whitney U per population (and ``by``) between responders and
    non-responders. With ``complete`` null percentages are left out instead
    of making a test undefined. Without ``by`` every panel population gets a
    row."""
    rows = arms.where(F.col("percentage").isNotNull()) if complete else arms
    keys = list(by) + ["population"]
    groups = populations(spark) if not by else None
    return mann_whitney(rows, keys, "percentage", "response", S.RESPONDER, S.NON_RESPONDER, groups=groups)


def significance(tests: DataFrame, alpha: float = S.ALPHA) -> DataFrame:
    return label_significance(tests, ["population"], alpha)


def cohort_box_stats(cohort: DataFrame, by=()) -> DataFrame:
    """Box statistics per (``by``, population, response) group present in the
    cohort; a group whose percentages are all null gets ``n`` 0 and null
    statistics."""
    keys = list(by) + ["population", "response"]
    return box_stats(cohort, keys, "percentage")


def cohort_box_outliers(cohort: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    out = box_outliers(cohort.select(*ARM_COLUMNS), ["population", "response"], "percentage", stats)
    return out.select(*ARM_COLUMNS)


def cohort_approx_quartiles(cohort: DataFrame, accuracy: int = 10000) -> DataFrame:
    return approx_quartiles(cohort, ["population", "response"], "percentage", accuracy)


def approx_population_medians(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median percentage per population, with exact ``n``."""
    q = F.percentile_approx(F.col("percentage"), 0.5, accuracy)
    return (summary.where(F.col("percentage").isNotNull()).groupBy("population")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("median")))


def cohort_sizes_by_timepoint(cohort: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct cohort samples and patients per time point and response. The
    cohort is reduced to one row per sample before the distinct counts."""
    per_sample = cohort.select("sample_id", "response").distinct()
    rows = with_sample_attributes(per_sample, samples.drop("response"), ["time_from_treatment_start", "patient_id"])
    return (rows.groupBy("time_from_treatment_start", "response")
            .agg(F.count_distinct("sample_id").alias("n_samples"),
                 F.count_distinct("patient_id").alias("n_patients")))


def reference_ranges(annotated: DataFrame, healthy: str = S.HEALTHY) -> DataFrame:
    """Where each patient's percentage lies among those of healthy donors, for
    the same population and sample type: ``id, sample_id, population,
    sample_type, indication, percentage, n_reference, percentile, position``.

    ``annotated`` holds annotated frequency rows; a donor's samples each count.
    Equal values count half in the percentile. ``position`` is ``low`` or
    ``high`` outside the donors' central 95 percent, else ``normal``. Percentiles
    come from a histogram of the two-decimal percentages, not from pairs of rows.
    """
    place = ["population", "sample_type", "percentage"]
    donor = F.col("indication").eqNullSafe(healthy)
    known = annotated.groupBy(*place).agg(F.count_if(donor & F.col("percentage").isNotNull()).alias("_equal"))
    group = Window.partitionBy(*place[:2])
    upto = F.sum("_equal").over(group.orderBy(F.col("percentage").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum("_equal").over(group)
    percentile = F.when(F.col("percentage").isNotNull() & (n > 0), (upto - F.col("_equal") / 2) * 100 / n)
    known = known.select(*place, n.alias("n_reference"), percentile.alias("percentile"))
    position = F.when(F.col("percentile") < 2.5, "low").when(F.col("percentile") > 97.5, "high").when(F.col("percentile").isNotNull(), "normal")
    return null_safe_join(annotated.where(~donor), known, place).select(
        "id", "sample_id", "population", "sample_type", "indication", "percentage", "n_reference", "percentile", position.alias("position"))


def cell_count_ranges(counts: DataFrame) -> DataFrame:
    """Box statistics of the raw cell numbers per population, which show
    instruments that count far too few or too many cells."""
    return box_stats(counts.select("population", "count"), ["population"], "count", many_values=True)


# --- course and outlook ------------------------------------------------------

def change_from_baseline(counts: DataFrame, samples: DataFrame, patients: DataFrame) -> DataFrame:
    """How far each population's percentage has moved from the patient's own
    baseline, for every cohort count row taken after the baseline time.

    The baseline pools the cells of all of the patient's baseline samples. It
    is null, and the change with it, when there are none, when they lack the
    population, or when they hold no cells. Both percentages have two decimals.
    """
    cells = (baseline_subset(samples, patients).select("sample_id", "patient_id")
             .join(counts.select("sample_id", "population", "count"), "sample_id")
             .groupBy("patient_id", "population").agg(F.sum("count").alias("_cells")))
    # One row per patient and population is left, so the window stays small.
    total = F.sum("_cells").over(Window.partitionBy("patient_id"))
    baseline = (cells.withColumn("_total", total)
                .select("patient_id", "population", exact_percentage(F.col("_cells"), F.col("_total")).alias("baseline_percentage")))
    later = (cohort_samples(samples, patients).where(F.col("time_from_treatment_start") > S.BASELINE_TIME)
             .select("sample_id", "patient_id", "response", "time_from_treatment_start"))
    own = likely_matches(counts, later, "sample_id")
    rows = (with_total(own, ["sample_id"], "count").join(later, "sample_id")
            .withColumn("percentage", exact_percentage(F.col("count"), F.col("total_count"))))
    return rows.join(baseline, ["patient_id", "population"], "left").select(
        "id", "sample_id", "patient_id", "population", "response", "time_from_treatment_start", "percentage",
        "baseline_percentage", F.round(F.col("percentage") - F.col("baseline_percentage"), 2).alias("change"))


def response_prediction(counts: DataFrame, samples: DataFrame, patients: DataFrame) -> DataFrame:
    """The probability that a baseline sample's patient responds, from the
    percentages of the five panel populations: ``sample_id, patient_id,
    response, probability``.

    A logistic regression on standardised percentages, with a small penalty on
    large weights, learns from the baseline samples of known responders and
    non-responders. Samples still awaiting a response are scored too. Samples
    that lack a population, hold one twice or have no cells are left out.
    Without both outcomes nothing can be learned, and there are no rows.
    """
    baseline = baseline_subset(samples, patients).select("sample_id", "patient_id", "response")
    panel = [F.col("population") == p for p in S.POPULATIONS]
    wide = (counts.join(baseline.select("sample_id"), "sample_id", "left_semi").groupBy("sample_id")
            .agg(F.sum("count").alias("_total"), F.array(*[F.count_if(p) for p in panel]).alias("_rows"),
                 *[F.sum(F.when(is_p, F.col("count"))).alias(p) for p, is_p in zip(S.POPULATIONS, panel)])
            .where(F.forall("_rows", lambda n: n == 1))
            .select("sample_id", *[exact_percentage(F.col(p), F.col("_total")).alias(p) for p in S.POPULATIONS])
            .dropna(subset=list(S.POPULATIONS)))
    usable = VectorAssembler(inputCols=list(S.POPULATIONS), outputCol="_shares").transform(baseline.join(wide, "sample_id"))
    known = (usable.where(F.col("response").isin(S.RESPONDER, S.NON_RESPONDER))
             .select("_shares", (F.col("response") == S.RESPONDER).cast("double").alias("_responds")))
    if known.select("_responds").distinct().count() < 2:
        return baseline.withColumn("probability", F.lit(0.0)).where(F.lit(False))
    model = LogisticRegression(featuresCol="_shares", labelCol="_responds", probabilityCol="_p", predictionCol="_label",
                               rawPredictionCol="_raw", regParam=0.01, maxIter=500, tol=1e-10).fit(known)
    return model.transform(usable).select("sample_id", "patient_id", "response",
                                          vector_to_array("_p")[1].alias("probability"))


# --- stored-table profiles -------------------------------------------------

def zero_total_samples(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("sample_id").agg(F.sum("count").alias("_t"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("_t") == 0).select("sample_id", "n_rows"))


def population_catalog(counts: DataFrame) -> DataFrame:
    return counts.groupBy("population").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample_id").alias("n_samples"),
        F.sum("count").alias("total_count"))


def incomplete_panels(counts: DataFrame) -> DataFrame:
    """Samples lacking a panel population or holding a population more than
    once. Counting rows per (sample, population) first keeps the per-sample
    lists as short as the number of populations."""
    per_pop = counts.groupBy("sample_id", "population").agg(F.count(F.lit(1)).alias("_n"))
    per_sample = per_pop.groupBy("sample_id").agg(
        F.sum("_n").alias("n_rows"),
        F.collect_set("population").alias("_present"),
        F.array_sort(F.collect_list(F.when(F.col("_n") >= 2, F.col("population")))).alias("repeated"),
    )
    panel = F.array(*[F.lit(p) for p in S.POPULATIONS])
    missing = F.filter(panel, lambda p: ~F.array_contains(F.col("_present"), p))
    return (per_sample.withColumn("missing", missing)
            .where((F.size("missing") > 0) | (F.size("repeated") > 0))
            .select("sample_id", "n_rows", "missing", "repeated"))


def patient_sample_counts(samples: DataFrame) -> DataFrame:
    t = F.col("time_from_treatment_start")
    return samples.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_distinct(t).alias("n_timepoints"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"))


def project_enrolment(projects: DataFrame, patients: DataFrame, samples: DataFrame) -> DataFrame:
    """Per project in the registry or named by a patient: patients, samples
    and baseline samples, zero where none."""
    registry = projects.select("project_id").distinct().withColumn("in_registry", F.lit(True))
    n_pat = patients.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_patients"))
    n_smp = (samples.select("patient_id").join(patients.select("patient_id", "project_id"), "patient_id")
             .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_samples")))
    n_base = baseline_subset(samples, patients).groupBy("project_id").agg(F.count(F.lit(1)).alias("n_baseline"))
    out = registry.join(n_pat, "project_id", "full").join(n_smp, "project_id", "full").join(n_base, "project_id", "full")
    return out.where(F.col("project_id").isNotNull() & (F.col("in_registry").isNotNull() | F.col("n_patients").isNotNull())).select(
        "project_id", F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_patients", "n_samples", "n_baseline")])
