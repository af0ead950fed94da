"""Interim analyses, the permutation test, cleaning and panel releases on small
made-up tables, against plain Python or simpler ways to the same result."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.plans import trial as tr
from immunotally.plans.cleaning import disagreements, harmonise
from immunotally.plans.interim import interim_analyses
from immunotally.plans.permutation import permutation_test
from immunotally.sources.sheet import RAW_SHEET, scan_sheet
from immunotally.streaming.feed import panel_releases, stream_panel_releases
from tests.helpers import assert_same_rows, spark_rows

UTC = dt.timezone.utc


def _line(file, row, time, sample="s1", subject="p1", condition="melanoma", response="yes", counts=("1", "2", "3", "4", "5"), **other):
    fields = dict(project="prj1", subject=subject, condition=condition, age="50", sex="F", treatment="miraclib", response=response,
                  sample=sample, sample_type="PBMC", time_from_treatment_start="0") | dict(zip(S.POPULATIONS, counts)) | other
    return (file, row, time, *[fields[f] for f in S.SHEET_FIELDS])


def test_permutation_test_agrees_with_all_reshuffles(spark):
    rng = random.Random(8)
    people = {f"p{i}": "yes" if i < 4 else "no" for i in range(9)}
    shares = {(p, c): [rng.choice([10.0, 20.5, 30.25, 40.0]) + (15 if r == "yes" and c == "nk_cell" else 0) for _ in range(rng.choice([1, 2]))]
              for p, r in people.items() for c in S.POPULATIONS}
    for p in people:
        shares[p, "monocyte"] = [7.0]
    arms = [(0, f"{p}-{i}", c, people[p], v) for (p, c), vs in shares.items() for i, v in enumerate(vs)]
    arms += [(0, "part-0", "b_cell", "yes", 99.0)]  # lacks four populations
    arms += [(0, f"both-{i}", c, r, 99.0) for i, r in enumerate(["yes", "no"]) for c in S.POPULATIONS]  # has two responses
    samples = spark.createDataFrame([(s, s.split("-")[0]) for s in {a[1] for a in arms}], "sample_id string, patient_id string")
    arms = spark.createDataFrame(arms, "id long, sample_id string, population string, response string, percentage double")
    got = {r.population: r for r in permutation_test(arms, samples).collect()}

    def superiority(chosen):
        out = []
        for c in S.POPULATIONS:
            pairs = [(np.mean(shares[a, c]), np.mean(shares[b, c])) for a in chosen for b in people if b not in chosen]
            out.append(np.mean([1.0 if x > y else 0.5 if x == y else 0.0 for x, y in pairs]))
        return out

    every = np.array([superiority(chosen) for chosen in itertools.combinations(people, 4)])
    sd = every.std(axis=0)
    own = np.array(superiority([p for p, r in people.items() if r == "yes"]))
    far = np.divide(abs(every - 0.5), sd, out=np.zeros_like(every), where=sd > 1e-12)
    seen = np.divide(abs(own - 0.5), sd, out=np.zeros_like(own), where=sd > 1e-12)
    for i, c in enumerate(S.POPULATIONS):
        r = got[c]
        assert (r.n1, r.n2) == (4, 5) and r.superiority == pytest.approx(own[i])
        assert r.p_value == pytest.approx(np.mean(far[:, i] >= seen[i] - 1e-9), abs=0.01)
        assert r.p_adjusted == pytest.approx(np.mean(far.max(axis=1) >= seen[i] - 1e-9), abs=0.01)

    alone = permutation_test(arms.where("response = 'yes'"), samples).collect()
    assert len(alone) == 5 and all(r.n2 == 0 and r.superiority is None and r.p_value is None for r in alone)


def test_permutation_test_deals_across_blocks(spark):
    """With many patients in several blocks, the test agrees with the rank test's normal approximation."""
    rng = random.Random(1)
    rows = [(0, f"s{i}", c, "yes" if i % 3 else "no", round(rng.gauss(50, 9) + (1.2 if i % 3 and c == "b_cell" else 0), 2))
            for i in range(900) for c in S.POPULATIONS]
    arms = spark.createDataFrame(rows, "id long, sample_id string, population string, response string, percentage double")
    samples = arms.selectExpr("sample_id", "sample_id AS patient_id").distinct()
    got = {r.population: r.p_value for r in permutation_test(arms, samples).collect()}
    want = {r.population: r.p_value for r in tr.responder_tests(arms, spark).collect()}
    assert got == pytest.approx(want, abs=0.01)


def test_harmonise_takes_the_most_frequent_spelling(spark):
    conditions = ["melanoma", "melanoma", "Melanoma ", "m\u00e9lanoma", "lung\u00a0 cancer", "Lung cancer", "NA", None, "NSCLC", "nsclc", ""]
    time = dt.datetime(2024, 1, 1, tzinfo=UTC)
    lines = [_line("f", i, time, condition=c, sex="F" if i else "female", age=" 50 ") for i, c in enumerate(conditions)]
    raw = spark.createDataFrame(lines + [lines[2]] * 5, RAW_SHEET)  # copies of a line count once
    once = harmonise(raw)
    rows = sorted(once.collect(), key=lambda r: r.src_row)
    assert once.columns == RAW_SHEET.fieldNames()
    assert [r.condition for r in rows] == ["melanoma"] * 4 + ["Lung cancer"] * 2 + ["NA", None, "NSCLC", "NSCLC", ""]
    assert [r.sex for r in rows] == ["female"] + ["F"] * 10 and {r.age for r in rows} == {" 50 "}
    assert_same_rows(spark_rows(harmonise(once)), spark_rows(once))


def test_harmonise_moves_only_copied_lines(spark):
    """A line without a copy stays in its partition; copies from different partitions become one line."""
    time = dt.datetime(2024, 1, 1, tzinfo=UTC)
    parts = [[_line(f"f{part}", i, time, condition=[None, "", "x", "X"][i % 4]) for i in range(20)] for part in range(4)]
    copied = [part[0] for part in parts]
    rows = [line for part in parts for line in part + copied]
    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), RAW_SHEET)
    got = harmonise(raw).withColumn("at", F.spark_partition_id()).collect()
    assert sorted((r.src_file, r.src_row) for r in got) == [(f"f{part}", i) for part in range(4) for i in range(20)]
    assert {r.condition for r in got} == {None, "", "X"}
    assert {(r.src_file, r.at) for r in got if r.src_row} == {(f"f{part}", part) for part in range(4)}
    assert harmonise(raw.limit(0)).isEmpty()


def test_disagreements_compare_latest_lines_by_value(spark):
    early, late = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    lab = [_line("lab", 1, early, "s1", counts=("1200.0", "2", "3", "4", "abc")), _line("lab", 2, early, "s2"), _line("lab", 3, early, "s3", sex="M"),
           _line("lab", 4, early, "NA")]
    site = [_line("old", 1, early, "s1", response="no"), _line("new", 1, late, "s1", counts=("1200", "2", "3", "5", "NA"), age="n/a"),
            _line("new", 2, late, "s3", sex="M"), _line("new", 3, late, "s4")]
    out = disagreements(*[scan_sheet(spark.createDataFrame(side, RAW_SHEET)) for side in (lab, site)])
    assert out.columns == ["sample", "column_name", "lab_value", "site_value", "lab_file", "site_file"]
    assert_same_rows(spark_rows(out), [("s1", "age", "50", None, "lab", "new"), ("s1", "nk_cell", "4", "5", "lab", "new"),
                                       ("s2", "sample", "s2", None, "lab", None)])


def _replay(records):
    """Panel releases by taking one record after the other."""
    latest, first, out = {}, {}, {}
    for rid, sample, pop, count, _, recorded, received in sorted(records, key=lambda r: (r[6], r[0])):
        if count is None or sample in out:
            continue
        first.setdefault(sample, received)
        cells = latest.setdefault(sample, {})
        pop = pop.strip().lower().replace(" ", "_")
        cells[pop] = max(cells.get(pop, ((recorded, rid), count)), ((recorded, rid), count))
        if set(S.POPULATIONS) <= set(cells):
            total = sum(c for _, c in cells.values())
            out[sample] = (sample, rid, first[sample], received, total,
                           *[int(cells[p][1] * 20000 + total) // (2 * total) / 100 if total else None for p in S.POPULATIONS])
    return list(out.values())


def test_panel_release_follows_arrival_in_any_reading_order(spark, scratch):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    names = [*S.POPULATIONS, "NK cell", "treg", " CD4_T_CELL"]
    records = [(i, f"s{rng.randint(1, 25)}", rng.choice(names), rng.choice([None, 0, 5, 70, 300]), None,
                start + dt.timedelta(hours=rng.randint(0, 50)), start + dt.timedelta(hours=rng.randint(0, 50))) for i in range(400)]
    want = _replay(records)
    assert 5 < len(want) <= 25
    rng.shuffle(records)
    utc = [(*r[:5], r[5].replace(tzinfo=UTC), r[6].replace(tzinfo=UTC)) for r in records]
    feed = spark.createDataFrame(utc, S.COUNT_FEED)

    def rows(df):
        shown = df.selectExpr("sample_id", "record_id", "unix_seconds(first_received_at)", "unix_seconds(released_at)", *df.columns[4:])
        return spark_rows(shown)

    seconds = [(r[0], r[1], int(r[2].replace(tzinfo=UTC).timestamp()), int(r[3].replace(tzinfo=UTC).timestamp()), *r[4:]) for r in want]
    assert_same_rows(rows(panel_releases(feed)), seconds)
    path = f"{scratch}/feed"
    feed.where("record_id % 3 > 0").repartition(2).write.parquet(path)
    stream_panel_releases(spark, path, f"{scratch}/stream", max_files_per_trigger=1)
    feed.where("record_id % 3 = 0").write.mode("append").parquet(path)
    assert_same_rows(rows(stream_panel_releases(spark, path, f"{scratch}/stream")), seconds)
