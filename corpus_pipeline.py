"""Turns a folder of raw tables into packed training sequences.

Each stage takes the documents that the previous one kept and writes its result
as Parquet, so that a lost executor or a restart repeats one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunotally.llm.decontamination import mark_leaks
from immunotally.llm.packing import pack_documents
from immunotally.llm.personal_data import find_personal_data, redact
from immunotally.llm.set_join import keep_one_per_group, link_sets
from immunotally.llm.toxicity import learn_toxicity, score_toxicity, with_labels
from immunotally.sources.tables import read_table
from immunotally.workspace import scratch_folder

#: Documents that are toxic with this probability or more are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    model = learn_toxicity(with_labels(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model, score_col="__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the
    smallest id. Copies share 80 % of their runs of five words or more."""
    return keep_one_per_group(docs, link_sets(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item or an edited copy of one."""
    marked = mark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and other identifiers by their kind."""
    return redact(docs, find_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
