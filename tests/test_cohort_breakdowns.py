"""Breakdowns of the cohort by time point and project, and approximate
statistics, against plain Python over small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from immunotally import jobs
from immunotally import schema as S
from immunotally.sources.tables import write_table


@pytest.fixture(scope="module")
def trial(spark, tmp_path_factory):
    """A folder of stored tables, and the cohort's rows worked out from them:
    (sample, patient, project, time, response, population, percentage)."""
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("trial"))
    patients = [(f"p{i}", f"prj{i % 2}", 40 + i, "FM"[i % 2], "melanoma" if i % 5 else "nsclc") for i in range(20)]
    samples, counts, cohort = [], [], []
    for i in range(90):
        patient = patients[rng.randrange(20)]
        time = rng.choice([0, 0, 7, None])
        response = rng.choice(["yes", "no"])
        samples.append((f"s{i}", patient[0], "PBMC", "miraclib", response, time))
        cells = [0] * 5 if i == 4 else [rng.randrange(1, 5000) for _ in S.POPULATIONS]
        for population, count in zip(S.POPULATIONS, cells):
            counts.append((len(counts) + 1, f"s{i}", population, count))
            if patient[4] == "melanoma":
                total = sum(cells)  # shares are rounded half up to two digits
                share = (20_000 * count + total) // (2 * total) / 100 if total else None
                cohort.append((f"s{i}", patient[0], patient[1], time, response, population, share))
    rows = {"projects": [("prj0",), ("prj1",)], "patients": patients, "samples": samples, "cell_counts": counts}
    for name, values in rows.items():
        write_table(spark.createDataFrame(values, S.TABLES[name]), folder, name, S.TABLES[name])
    return folder, cohort, samples, patients


def _u(yes, no):
    return sum((a > b) + (a == b) / 2 for a in yes for b in no)


@pytest.mark.parametrize("job, column, at", [("response_test_by_timepoint", "time_from_treatment_start", 3),
                                             ("response_test_by_project", "project_id", 2), ("mann_whitney_u_complete", None, None)])
def test_responder_tests_of_subgroups(spark, trial, job, column, at):
    folder, cohort, _, _ = trial
    arms = defaultdict(lambda: {"yes": [], "no": []})
    for row in cohort:
        if column or row[6] is not None:
            arms[row[at] if column else None, row[5]][row[4]].append(row[6])
    got = getattr(jobs, job)(spark, folder).collect()
    assert len(got) == len(arms)
    for r in got:
        yes, no = arms[r[column] if column else None, r.population].values()
        assert (r.n1, r.n2) == (len(yes), len(no))
        if not yes or not no or None in yes + no:
            assert (r.u, r.p_value, r.method) == (None, None, "undefined")
        else:
            assert r.u == pytest.approx(_u(yes, no)) and 0 <= r.p_value <= 1
            assert r.method == ("exact" if min(len(yes), len(no)) <= 8 and len({*yes, *no}) == len(yes + no) else "asymptotic")


def test_box_statistics_by_time_point(spark, trial):
    folder, cohort, _, _ = trial
    groups = defaultdict(list)
    for row in cohort:
        if row[6] is not None:
            groups[row[3], row[5], row[4]].append(row[6])
    got = {(r.time_from_treatment_start, r.population, r.response): r for r in jobs.boxplot_stats_by_timepoint(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        r = got[key]
        assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == pytest.approx(
            (len(values), q1, median, q3, min(q1, *inside, q1), max(q3, *inside, q3)))


def test_cohort_and_baseline_sizes(spark, trial):
    folder, cohort, samples, patients = trial
    sizes = defaultdict(lambda: (set(), set()))
    for row in cohort:
        sizes[row[3], row[4]][0].add(row[0])
        sizes[row[3], row[4]][1].add(row[1])
    got = {(r[0], r[1]): (r.n_samples, r.n_patients) for r in jobs.cohort_sizes_by_timepoint(spark, folder)
           .select("time_from_treatment_start", "response", "n_samples", "n_patients").collect()}
    assert got == {k: (len(s), len(p)) for k, (s, p) in sizes.items()}

    by_id, baseline = {p[0]: p for p in patients}, defaultdict(list)
    for s in samples:
        patient = by_id[s[1]]
        if s[5] == 0 and patient[4] == "melanoma":
            for key in (("project_id", patient[1]), ("response", s[4]), ("sex", patient[3])):
                baseline[key].append(s[1])
    got = {(r.dimension, r.value): (r.n_samples, r.n_patients) for r in jobs.baseline_patient_counts(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in baseline.items()}


def test_approximate_quartiles_are_observed_values_of_about_that_rank(spark, trial):
    folder, cohort, _, _ = trial
    groups = defaultdict(list)
    for row in cohort:
        if row[6] is not None:
            groups[row[5], row[4]].append(row[6])
    got = jobs.approx_boxplot_quartiles(spark, folder).collect()
    assert {(r.population, r.response): r.n for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = np.sort(groups[r.population, r.response])
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            rank = int(np.argmin(abs(values - value))) + 1
            assert values[rank - 1] == pytest.approx(value) and abs(rank - share * r.n) <= 0.01 * r.n + 1
    assert {r.population: r.n for r in jobs.approx_population_medians(spark, folder).collect()} == dict.fromkeys(S.POPULATIONS, 89)
