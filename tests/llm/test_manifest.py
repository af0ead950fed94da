"""Manifests and their proofs against trees built one node after the other."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from immunotally.llm import manifest

ROWS = "source string, doc_id long, digest string, digest_now string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf the digests left and right of its way up."""
    ways = [[] for _ in leaves]
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            digests = [d for d, _ in run]
            for j, (_, under) in enumerate(run):
                for i in under:
                    ways[i].append((digests[:j], digests[j + 1:]))
        nodes = [(_hash(*[d for d, _ in run]), [i for _, under in run for i in under]) for run in runs]
    return nodes[0][0], ways


def _expected(rows):
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted([r[1:] for r in rows if r[0] == g], key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for g in groups]
    trees = [_tree([d for _, d, _ in m]) for m in members]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = []
    for m, (subroot, ways), top in zip(members, trees, tops):
        for (key, digest, now), way in zip(m, ways):
            for left, right in way + top:
                now = _hash(*left, now, *right)
            proof = _hash(*[d for left, right in way + top for d in left + right])
            out.append((key, digest, subroot, root, proof, now, now == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 2}, {"a": 16, "b": 17, "": 1, "é": 257, "z": 4100, None: 3, **{f"g{i}": 1 + i % 3 for i in range(15)}}])
def test_proofs_lead_to_the_root(spark, sizes):
    rng = random.Random(len(sizes))
    rows = []
    for group, n in sizes.items():
        for _ in range(n):
            digest = _hash(str(rng.random()))
            rows.append((group, rng.choice([None, *range(10**6)]) if n == 3 else rng.randrange(10**9), digest,
                         digest if rng.random() < 0.8 else _hash("changed")))
    rows += rows[-2:]  # repeated rows
    got = manifest.prove_rows(spark.createDataFrame(rows, ROWS), group_col="source", key_col="doc_id").collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.prove_rows(spark.createDataFrame([], ROWS), group_col="source", key_col="doc_id").count() == 0


def test_nodes_are_numbered_in_postorder(spark):
    for leaves in (1, 2, 16, 17, 256, 300, 4097):
        order = []

        def visit(level, at):
            if level:
                for child in range(16 * at, min(16 * at + 16, -(-leaves // 16 ** (level - 1)))):
                    visit(level - 1, child)
            order.append((level, at))

        visit(next(level for level in range(9) if 16 ** level >= leaves), 0)
        nodes = spark.createDataFrame([(place, level, at) for place, (level, at) in enumerate(order)], "place long, level int, at long")
        for level in {level for level, _ in order}:
            wrong = nodes.where(F.col("level") == level).where(
                F.col("place") != manifest.log_position(level, F.col("at"), F.lit(leaves).cast("long")))
            assert wrong.isEmpty()


def test_row_digests_keep_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "-", 1), ("-", None, 1), ("é", "", None)], "a string, b string, n long")
    got = [r[0] for r in rows.select(manifest.row_digest("a", "b", "n")).collect()]
    assert got == [_hash(x) for x in ("2:ab1:c1:1", "1:a2:bc1:1", "-1:-1:1", "1:--1:1", "2:é0:-")]
