"""The responder comparison as it stood at the end of every month of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.functions.arith import exact_percentage
from immunotally.operators.reshape import keep_last, to_long
from immunotally.operators.stats import mann_whitney
from immunotally.plans import sheet as sh
from immunotally.workspace import checkpointed

MICROS_PER_DAY = 86_400_000_000


def month_start(ts: Column) -> Column:
    """The first day of the UTC calendar month, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def interim_analyses(raw: DataFrame) -> DataFrame:
    """Per month in which a sheet line landed, and panel population, the rank
    test of responders against non-responders on what was known by its end:
    ``month, population, n1, n2, u, p_value, method``.

    A sample counts in its latest valid version by then, with the indication of
    its patient's first valid line. Samples without cells are left out. Every
    sample version is in force for a span of months, and versions with equal
    percentages and spans are counted together, so only those counts, not the
    samples, are repeated for each month.
    """
    # parsed once, since the lines are used for months, patients and versions
    parsed = checkpointed(sh.lines(raw).select(*S.LINE_ORDER, "has_problem", *S.SHEET_FIELDS))
    valid = parsed.where(~F.col("has_problem"))
    # A later line never comes before a patient's first one, so the indication holds for all months.
    patients = sh.dedup_patients(raw, valid).where(F.col("indication") == S.COHORT_INDICATION).select(F.col("patient_id").alias("subject"))
    last = keep_last(valid.withColumn("month", month_start(F.col("file_time"))), ["sample", "month"], S.LINE_ORDER,
                     ["subject", "sample_type", "treatment", "response", *S.POPULATIONS])
    versions = last.withColumn("until", F.lead("month").over(Window.partitionBy("sample").orderBy("month")))
    cohort = versions.where((F.col("sample_type") == S.COHORT_SAMPLE_TYPE) & (F.col("treatment") == S.COHORT_TREATMENT)
                            & F.col("response").isin(S.RESPONDER, S.NON_RESPONDER)).join(patients, "subject", "left_semi")
    version = ["month", "until", "response", "total"]
    cells = cohort.withColumn("total", sum(F.col(p) for p in S.POPULATIONS)).select(*version, *S.POPULATIONS)
    spans = (to_long(cells, version, S.POPULATIONS, "population", "count").where(F.col("total") != 0)
             .withColumn("percentage", exact_percentage(F.col("count"), F.col("total")))
             .groupBy("month", "until", "response", "population", "percentage").agg(F.count("*").alias("n")))

    months = parsed.select(month_start(F.col("file_time")).alias("month")).distinct()
    newest = months.agg(F.add_months(F.max("month"), 1).alias("end"), F.lit(0).alias("one"))
    in_force = F.sequence("month", F.add_months(F.coalesce("until", "end"), -1), F.expr("INTERVAL 1 MONTH"))
    known = (spans.withColumn("one", F.lit(0)).join(F.broadcast(newest), "one")
             .select(F.explode(in_force).alias("month"), "response", "population", "percentage", "n")
             .join(months, "month", "left_semi"))
    groups = months.select("month", F.explode(F.array(*[F.lit(p) for p in S.POPULATIONS])).alias("population"))
    return mann_whitney(known, ["month", "population"], "percentage", "response", S.RESPONDER, S.NON_RESPONDER, groups, weight="n")
