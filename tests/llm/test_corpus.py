"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from immunotally.sources.tables import read_table


def test_all_stages_on_small_tables(spark, scratch):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(800)]

    def text(n=60):
        return [rng.choice(words) for _ in range(n)]

    # made-up insults
    docs = {i: " ".join(text() + (["grumblewort", "snotgoblin"] * 3 if i % 5 == 0 else [])) for i in range(300)}
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    item, copied = " ".join(text(25)), text(80)
    docs |= {400: " ".join(text() + [item] + text()), 401: " ".join(copied), 402: " ".join([*copied, "end"]), 403: " ".join(copied),
             404: " ".join([*text(), "write to someone@example.org"]), 405: None, 406: "", 407: " ".join(text(3000))}
    rows = [(i, t, "en", "web", len(t or ""), "more") for i, t in docs.items()]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaks string"),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    seen, frame = {}, read_table(spark, scratch, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, frame, scratch).write.parquet(f"{scratch}/{name}")
        frame = spark.read.parquet(f"{scratch}/{name}")
        assert frame.columns == tables["documents"].columns
        seen[name] = {r.doc_id: r.text for r in frame.collect()}
    clean = {i for i in docs if i % 5 or i >= 400}
    assert len(clean - seen["toxicity"].keys()) < 10 and len(seen["toxicity"].keys() - clean) < 10
    assert seen["toxicity"].keys() - seen["near copies"].keys() == {402, 403}
    assert seen["near copies"].keys() - seen["benchmark leaks"].keys() == {400}
    assert seen["personal data"][404].endswith("write to <email>") and seen["personal data"][405] is None

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == seen["personal data"].keys()
    assert all(len(r.ids) == r.length <= 2048 for r in packed) and sum(r.doc_id == 407 for r in packed) > 1
