"""Groups spelling variants: words that differ by one letter from a much more
frequent one.

All words stand in two tries, one read forwards, one backwards. Leaving out one
letter of a word leaves a node of each: the one that its beginning ends in, and
the one that its end begins in. Two words with a pair of nodes in common differ
in that letter only, or one has a letter there that the other lacks. So a join
on pairs of integers finds exactly the words at one change's distance, and no
two words are ever compared.

A node's number is a 64-bit hash that follows from its parent's number and the
letter between them. Tasks number nodes alike without sharing a trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunotally.llm.shingles import mix
from immunotally.operators.reshape import with_ordinal
from immunotally.workspace import checkpointed

#: Letters of a word; A-Z count as a-z. A pair of nodes is common to one word for each of them at most.
LETTERS = "a-zÀ-ÿ"


def count_words(docs: DataFrame, text_col: str, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) for the runs of letters that are long and frequent enough."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(text_col, capitals, capitals.lower()), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def trie_nodes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the nodes on each word's path, root included; ``letters``
    holds the words one after the other."""
    starts = np.cumsum(lengths) - lengths
    first = starts + np.arange(len(lengths))
    nodes = np.zeros(len(letters) + len(lengths), dtype=np.uint64)
    words, depth = np.flatnonzero(lengths), 0
    while len(words):
        here = first[words] + depth
        nodes[here + 1] = mix(nodes[here] * np.uint64(0x9E3779B97F4A7C15) + letters[starts[words] + depth] + np.uint64(1))
        depth += 1
        words = words[lengths[words] > depth]
    return nodes


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """(word, prefix, suffix, full, first) for each way to leave out a letter
    (``full``) and each place between letters (not ``full``). ``first`` marks
    the first of equal letters in a row: leaving out any of them is the same."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    inner = np.arange(len(letters)) - (ends - lengths)[word]
    forward, backward = trie_nodes(letters, lengths), trie_nodes(letters[(ends - 1)[word] - inner], lengths)
    # node i of a word stands before its letter i; backwards, node length - i does
    gaps = np.repeat(np.arange(len(words)), lengths + 1)
    begin = ends - lengths + np.arange(len(words))
    at = np.arange(len(forward)) - begin[gaps]
    before = begin[word] + inner
    new = np.ones(len(letters), dtype=bool)
    new[1:] = (letters[1:] != letters[:-1]) | (inner[1:] == 0)
    return (np.concatenate([word, gaps]),
            np.concatenate([forward[before], forward]).view(np.int64),
            np.concatenate([backward[begin[word] + lengths[word] - inner - 1], backward[begin[gaps] + lengths[gaps] - at]]).view(np.int64),
            np.arange(len(word) + len(gaps)) < len(word), np.concatenate([new, np.zeros(len(gaps), dtype=bool)]))


def _near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): for each of ``words`` (id, word, n) that has near
    words, their number and the most frequent one, as (n, -id)."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, prefix, suffix, full, first = node_pairs(batch["word"].tolist())
            yield pd.DataFrame({"prefix": prefix, "suffix": suffix, "n": batch["n"].to_numpy()[word],
                                "minus_id": -batch["id"].to_numpy()[word], "full": full, "first": first})

    found = words.select("id", "word", "n").mapInPandas(
        pairs, "prefix long, suffix long, n long, minus_id long, full boolean, first boolean")
    # a group holds one word for each letter, and the one without a letter there
    groups = (found.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("n", "minus_id", "full", "first")).alias("all"))
              .where(F.size("all") > 1).select(F.sort_array("all", asc=False).alias("all"))
              .select("all", F.filter("all", lambda w: w["full"]).alias("filled"), F.filter("all", lambda w: w["first"]).alias("firsts"),
                      F.get(F.filter("all", lambda w: ~w["full"]), F.lit(0)).alias("gap")))

    def named(w: Column) -> Column:
        return F.when(w.isNotNull(), F.struct(w["n"].alias("n"), w["minus_id"].alias("minus_id")))

    def near(w: Column) -> Column:
        top, gap = F.get("filled", F.lit(0)), F.when(w["first"], F.col("gap"))
        other = F.when(top["minus_id"] == w["minus_id"], F.get("filled", F.lit(1))).otherwise(top)
        return F.struct(
            (-w["minus_id"]).alias("id"),
            F.when(w["full"], F.size("filled") - 1 + gap.isNotNull().cast("int")).otherwise(F.size("firsts")).alias("n_near"),
            F.when(w["full"], F.greatest(named(other), named(gap))).otherwise(named(F.get("firsts", F.lit(0)))).alias("best"))

    return (groups.select(F.inline(F.transform("all", near))).where("n_near > 0")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) for each of ``forms`` (id, form): where its chain of forms
    ends. Each round doubles the steps taken."""
    steps = checkpointed(forms.select("id", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        new = checkpointed(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if new.where("moved").isEmpty():
            return new.select("id", "root")
        steps = new.select("id", "root")


def group_variants(docs: DataFrame, *, text_col: str = "text", least_letters: int = 5, least_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """One row for each word of ``least_letters`` letters or more that occurs
    ``least_count`` times or more in all texts: (word, form, root, n, n_near,
    form_n).

    Near words differ by one letter added, left out or replaced. ``form`` is
    the near word that occurs most often (of several, the first in code-point
    order), if it occurs ``ratio`` times as often as the word or more; else
    null. ``root`` is where following the forms ends, the word itself if it has
    none. ``n_near`` counts the near words.

    Null and empty texts hold no words. Other columns are ignored. ``ratio``
    must be above 1, so that forms lead to ever more frequent words.
    """
    if ratio <= 1:
        raise ValueError(f"ratio {ratio}: has to be above 1")
    # numbered in code-point order
    words = checkpointed(with_ordinal(count_words(docs, text_col, least_letters, least_count), ["word"], "id"))
    near = checkpointed(_near_words(words))
    forms = (words.join(near, "id").where(F.col("best.n") >= F.col("n") * ratio)
             .select("id", (-F.col("best.minus_id")).alias("form"), F.col("best.n").alias("form_n")))
    forms = checkpointed(forms)
    names = words.select("id", "word")
    known = (forms.join(_roots(forms), "id")
             .join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root"))
    return (words.join(near.select("id", "n_near"), "id", "left").join(known, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
