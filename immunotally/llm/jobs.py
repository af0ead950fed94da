"""Ready-to-run jobs over a folder of Parquet tables; each takes ``(spark,
folder)`` and returns one row per document, vector, page or piece."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunotally.llm.chat import format_chats, read_chat
from immunotally.llm.decontamination import mark_leaks
from immunotally.llm.licenses import license_report
from immunotally.llm.packing import pack_documents
from immunotally.llm.page_text import extract_text
from immunotally.llm.personal_data import find_personal_data, personal_data_report
from immunotally.llm.set_join import link_sets
from immunotally.llm.sharding import place_in_shards
from immunotally.llm.toxicity import learn_toxicity, score_toxicity, with_labels
from immunotally.llm.vector_join import link_vectors
from immunotally.sources.tables import read_table


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return link_sets(read_table(spark, root, "documents"), 4, 0.85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document, placed in one of 256 shards by its id."""
    return place_in_shards(read_table(spark, root, "documents"), "doc_id", [f"shard-{i:03d}" for i in range(256)])


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence phrases and detections of every document."""
    return license_report(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_data_report(find_personal_data(read_table(spark, root, "documents")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    return (extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Formats conversations and reads them back: per conversation the number
    of turns, digests of its turns and of the text that training learns, and
    the length of the formatted text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(ids: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for tokens, learned in zip(ids, loss):
            turns, text, shown = read_chat(tokens, learned, path)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(text),
                         hashlib.sha256(text.encode()).hexdigest(), len(shown)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_chats(turns, path).select("conv_id", digest("ids", "loss").alias("d")).select("conv_id", "d.*")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, start, end, score) for each benchmark item found in a
    document."""
    found = mark_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return (found.select("doc_id", F.inline("leaks"))
            .select("doc_id", F.col("item").alias("item_id"), "start", "end", "score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the labels, chosen by
    id, is held out, so that the score can be judged on them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(with_labels(docs.select("doc_id", "text"), labels.where(~held_out)))
    return (score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
