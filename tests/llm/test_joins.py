"""Set and vector joins against brute force over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from immunotally.llm import set_join, vector_join


def _components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _grams(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, threshold, block", [(4, 0.85, 4096), (5, 0.8, 8)])
def test_set_join_finds_every_link(spark, monkeypatch, n, threshold, block):
    monkeypatch.setattr(set_join, "LIST_BLOCK", block)
    rng = random.Random(n)
    texts = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one  TWO", 6: "x" * 100_000, 7: "é ß 中"}
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(999)}"
            texts[len(texts) + 1] = " ".join(words)
    sets = {i: _grams(t, n) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    expected = _components(sets, links)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, component_id long")
    got = set_join.link_sets(docs, n, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}
    kept = set_join.keep_one_per_group(docs, set_join.link_sets(docs, n, threshold))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_set_join_takes_empty_tables_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert set_join.link_sets(spark.createDataFrame([], schema)).count() == 0
    got = set_join.link_sets(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in got if r.doc_id) == [(False, 1), (False, 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_set_join_lets_any_text_of_a_repeated_id_link(spark):
    rng = random.Random(3)
    bases = [[f"w{rng.randrange(300)}" for _ in range(40)] for _ in range(4)]
    rows = [(1, ""), (2, "")]
    for i in range(90):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(40)] = f"e{rng.randrange(99)}"
        rows.append((i if i < 50 else rng.randrange(50), " ".join(words)))
    sets = [(i, _grams(t, 4)) for i, t in rows]
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y)]
    expected = _components({i for i, _ in rows}, links)
    got = set_join.link_sets(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0.85).collect()
    assert len(got) == len(rows) and {(r.doc_id, r.component_id) for r in got} == set(expected.items())


@pytest.mark.parametrize("block", [4096, 32])
def test_vector_join_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(40, 6))
    rows = [(i, (centres[i % 40] + rng.normal(size=6) * rng.choice([0, 0.15, 0.4])).tolist()) for i in range(400)]
    odd = [(900, None), (901, []), (902, [0.0] * 6), (903, [float("nan")] * 6), (904, [None] + [1.0] * 5),
           (905, [float("inf")] + [1.0] * 5)]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = _components(range(400), list(zip(*np.nonzero(near))))
    expected = {i: (int(near[i].sum()), label[i], label[i] == i) for i in range(400)} | {i: (0, i, True) for i, _ in odd}
    got = vector_join.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected


def test_vector_join_pairs_blocks_without_shuffling_them(spark):
    rows = [(n << 32, bytearray(b"x"), [0.5 * n], [0.5 * n + 0.1]) for n in range(6)]
    blocks = spark.createDataFrame(rows, "block long, vectors binary, low array<double>, high array<double>")
    pairs = vector_join._near_blocks(blocks, 0.45)
    found = [tuple(sorted((r.block_a >> 32, r.block_b >> 32))) for r in pairs.collect()]
    assert sorted(found) == sorted([(n, n) for n in range(6)] + [(n, n + 1) for n in range(5)])
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_vector_join_takes_an_empty_table(spark):
    assert vector_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
