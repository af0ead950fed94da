"""Exact similarity join on sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Every link between different sets is found; none is missed for
speed. Work is skipped where one set's answers follow from another's:

* Documents with equal sets share every answer, so only one of them (the one
  with the smallest id) takes part.
* Index lists hold each set under its first n-grams in a common order. Sets
  that are similar enough must meet in one of these lists. Boilerplate comes
  last in that order, so that lists stay short.
* In each list, all sets are first compared with one pivot. Sets that link to
  the same pivot already share a component: their pairs are skipped later.
* The answers of other pairs follow from the pivot's where they can: if two sets
  differ from it in x and y n-grams, they differ from each other in at least
  abs(x - y) and at most x + y. Only pairs in between are compared themselves.
* Entries keep the position of their n-gram in the set. Two sets share nothing
  but earlier n-grams before it and later ones after it. Lists are sorted by set
  size, then position, so that a scan skips the rest of a size once positions lie
  too far apart, and ends at the first entry that is too large. Long lists are cut
  into blocks that different tasks compare. A bitmap of each set rules out
  most pairs before any set is read in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunotally.llm.components import connected_components
from immunotally.llm.shingles import mix, ngram_hashes, shingle_set, word_hashes
from immunotally.workspace import scratch_folder

#: Counters of the frequency sketch, as a power of two, and how many of them
#: one row of the sketch holds.
SKETCH_BITS, SKETCH_ROW = 21, 1 << 16
#: Entries of one index list that a task compares with each other at once.
LIST_BLOCK = 4096


def _saved(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the session's shared folder and read back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequent_ngrams(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """A bit per hash bucket: set where the bucket's n-grams occur far more
    often than the average bucket's. Counts cover every document; the sketch
    has a fixed size (2 ** SKETCH_BITS buckets) whatever the input."""
    rows = (1 << SKETCH_BITS) // SKETCH_ROW

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(ngram_hashes(word_hashes(text), n) >> np.uint64(64 - SKETCH_BITS))
                size += len(held[-1])
                if size > 1 << 20:
                    total += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(total))
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        for row in np.unique(used // SKETCH_ROW):
            own = used[used // SKETCH_ROW == row]
            yield pd.DataFrame({"row": [row], "at": [(own % SKETCH_ROW).astype("<u2").tobytes()],
                                "n": [total[own].astype("<u4").tobytes()]})

    def merge(key: tuple[Any, ...], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SKETCH_ROW, dtype=np.int64)
        for part in parts:
            for at, k in zip(part["at"], part["n"]):
                total[np.frombuffer(at, "<u2")] += np.frombuffer(k, "<u4")
        yield pd.DataFrame({"row": [key[0]], "n": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "row long, at binary, n binary")
    total = np.zeros((rows, SKETCH_ROW), dtype=np.int64)
    for row in parts.groupBy("row").applyInPandas(merge, "row long, n binary").collect():
        total[row["row"]] = np.frombuffer(row["n"], "<u4")
    total = total.ravel()
    usual = np.median(total)
    return np.packbits(total > usual + np.maximum(64, 8 * np.sqrt(usual)))


def _bitmap(grams: np.ndarray) -> bytes:
    """The parity of the number of n-grams in each of 512 or more buckets. The
    bits that differ between two sets never outnumber the n-grams that do."""
    bits = max(512, 1 << int(len(grams) * 2 // 5).bit_length())
    at = mix(grams) & np.uint64(bits - 1)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _apart(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each pair of bitmaps, the least number of n-grams that differ."""
    out = np.zeros(len(a), dtype=np.int64)
    sizes = np.array([(len(x), len(y)) for x, y in zip(a, b)]).reshape(-1, 2)
    for wide, narrow in np.unique(sizes, axis=0):
        at = np.flatnonzero((sizes == (wide, narrow)).all(axis=1))
        x = np.frombuffer(b"".join([a[i] for i in at]), "<u8").reshape(len(at), -1)
        y = np.frombuffer(b"".join([b[i] for i in at]), "<u8").reshape(len(at), -1)
        while x.shape[1] > y.shape[1]:
            x = x[:, :x.shape[1] // 2] ^ x[:, x.shape[1] // 2:]
        while y.shape[1] > x.shape[1]:
            y = y[:, :y.shape[1] // 2] ^ y[:, y.shape[1] // 2:]
        out[at] = np.bitwise_count(x ^ y).sum(axis=1)
    return out


def _may_link(n_a, n_b, apart, num: int, den: int) -> np.ndarray:
    """Whether sets of these sizes that differ in ``apart`` n-grams at least
    can reach the similarity num / den."""
    total = np.asarray(n_a, dtype=np.int64) + np.asarray(n_b, dtype=np.int64)
    return den * (total - apart) >= num * (total + apart)


def link_sets(docs: DataFrame, n: int = 5, threshold: float = 0.8, *, id_col: str = "doc_id",
              text_col: str = "text", name: str = "set-join") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (the size of its set
    of distinct ``n``-grams of words) and ``component_id`` (the smallest id
    that links reach).

    Words are runs of non-space characters, A-Z read as a-z. A text with fewer
    than ``n`` words has one n-gram, all its words. Null, empty and blank texts
    have an empty set and link with nothing. Rows that share an id count as one
    document, which links whatever any of them links; a row with a null id
    keeps a null component. Other columns are ignored.
    """
    ratio = Fraction(str(threshold))
    num, den = ratio.numerator, ratio.denominator
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, "text", n))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        late = frequent.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                grams = shingle_set(text, n)
                if not len(grams):
                    rows.append((doc, 0, None, None, None))
                    continue
                size = len(grams)
                bucket = (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                last = (late[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1
                first = size - -(-num * size // den) + 1
                order = np.argsort(last, kind="stable")[:first]
                rows.append((doc, size, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                             _bitmap(grams), grams[order].view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n", "key", "bits", "first"]).astype({"id": "Int64"})

    signed = _saved(docs.mapInPandas(sign, "id long, n long, key binary, bits binary, first array<long>"),
                    f"{name}-signed")
    members = signed.groupBy("key").agg(F.min("id").alias("rep")).where("key is not null and rep is not null")
    sets = (signed.where("key is not null").join(members.select(F.col("rep").alias("id"), "key"), ["id", "key"])
            .dropDuplicates(["id", "key"]))
    token = "partition by token"
    lists = _saved(
        sets.select("id", "n", F.posexplode("first").alias("pos", "token"))
        .withColumns({"size": F.expr(f"count(*) over ({token})"), "pivot": F.expr(f"min(struct(id, n)) over ({token})")})
        .where("size > 1").select("token", "id", "n", "pos", F.col("pivot.id").alias("pivot"),
                                  F.col("pivot.n").alias("pivot_n")), f"{name}-lists")
    bits = sets.select("id", "n", "bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            near = _may_link(p["n_a"], p["n_b"], _apart(list(p["bits_a"]), list(p["bits_b"])), num, den)
            yield p.loc[near, ["a", "b"]]

    stars = (lists.where(f"id <> pivot and {den} * least(n, pivot_n) >= {num} * greatest(n, pivot_n)")
             .select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
             .join(bits.toDF("a", "n_a", "bits_a"), "a").join(bits.toDF("b", "n_b", "bits_b"), "b")
             .mapInPandas(compare, "a long, b long"))
    answers = compare_sets(stars, docs, n, num, den, f"{name}-stars")
    links = answers.where("linked").select("a", "b")
    known = connected_components(links)

    rest = (lists.select("token", "id", "pos", "pivot").join(known.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
            .withColumn("several", F.expr(f"min(component) over ({token}) <> max(component) over ({token})"))
            .where("several").join(bits, "id")
            .join(answers.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "apart"), ["pivot", "id"], "left")
            .withColumn("apart", F.expr("if(id = pivot, 0, coalesce(apart, -1))"))
            .withColumn("rank", F.expr("row_number() over (partition by token order by n, pos, id) - 1"))
            .withColumn("blocks", F.expr(f"cast((count(*) over ({token}) - 1) / {LIST_BLOCK} as int)"))
            .withColumn("own", F.expr(f"cast(rank / {LIST_BLOCK} as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks)")))
            .select("token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "id", "n", "pos", "apart", "component", "bits"))
    pairs = _saved(rest.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high", "n", "pos", "id")
                   .mapInPandas(lambda batches: _pairs_in_lists(batches, num, den), "a long, b long, sure boolean")
                   .groupBy("a", "b").agg(F.bool_or("sure").alias("sure")), f"{name}-open")
    more = compare_sets(pairs.where("not sure").select("a", "b"), docs, n, num, den, f"{name}-pairs").where("linked")
    # an id with several sets joins what each of them equals
    several = (signed.where("key is not null").groupBy("id")
               .agg(F.min(F.xxhash64("key")).alias("low"), F.max(F.xxhash64("key")).alias("high")).where("low <> high"))
    equal = signed.join(several, "id", "left_semi").join(members, "key").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    final = connected_components(links.union(more.select("a", "b")).union(pairs.where("sure").select("a", "b")).union(equal))
    return (signed.select("id", "n", "key").join(members, "key", "left")
            .join(final.withColumnRenamed("node", "rep"), "rep", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "rep", "id")).alias("component_id")))


def _pairs_in_lists(batches: Iterator[pd.DataFrame], num: int, den: int) -> Iterator[pd.DataFrame]:
    """The pairs of different components in each index list that may link, and
    whether they are sure to. Rows come sorted by list, size and position.
    ``apart`` is how far a set is from the list's pivot, -1 if unknown."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = 0 if held is None else len(held)
        key = rows[["token", "low", "high"]].to_numpy()
        n, pos, apart, own, comp = (rows[c].to_numpy() for c in ("n", "pos", "apart", "own", "component"))
        ids, bits = rows["id"].to_numpy(), rows["bits"].to_numpy()
        split = key[:, 1] != key[:, 2]
        # where the next list or size begins
        begins = np.flatnonzero(np.append((key[1:] != key[:-1]).any(axis=1) | (n[1:] != n[:-1]), True)) + 1
        next_size = begins[np.searchsorted(begins, np.arange(len(rows)), side="right")]
        left = np.arange(len(rows))
        right = np.maximum(left + 1, new)
        while len(left):
            inside = right < len(rows)
            left, right = left[inside], right[inside]
            go_on = (key[left] == key[right]).all(axis=1) & (den * n[left] >= num * n[right])
            left, right = left[go_on], right[go_on]
            shared = (np.minimum(pos[left], pos[right]) + np.minimum(n[left] - pos[left], n[right] - pos[right]))
            close = (num + den) * shared >= num * (n[left] + n[right])
            # a pair inside one block belongs to that block's own list
            at = close & (comp[left] != comp[right]) & (~split[left] | (own[left] != own[right]))
            a, b = left[at], right[at]
            known = (apart[a] >= 0) & (apart[b] >= 0)
            open_ = ~known | _may_link(n[a], n[b], np.abs(apart[a] - apart[b]), num, den)
            a, b, known = a[open_], b[open_], known[open_]
            if len(a):
                sure = known & _may_link(n[a], n[b], apart[a] + apart[b], num, den)
                near = sure | _may_link(n[a], n[b], _apart(list(bits[a]), list(bits[b])), num, den)
                if near.any():
                    yield pd.DataFrame({"a": np.minimum(ids[a], ids[b])[near], "b": np.maximum(ids[a], ids[b])[near],
                                        "sure": sure[near]})
            # later entries of this size only lie further behind
            right = np.where(close | (pos[right] < pos[left]), right + 1, next_size[right])
        same = (key == key[-1]).all(axis=1) & (den * n >= num * n[-1])
        held = rows[same].reset_index(drop=True)


def compare_sets(pairs: DataFrame, docs: DataFrame, n: int, num: int, den: int, name: str) -> DataFrame:
    """For each pair (a, b), in how many n-grams the two sets differ (``apart``)
    and whether they are similar enough (``linked``). Where an id stands for
    several sets, any may link, and ``apart`` is null unless it is the same for all."""
    pairs = _saved(pairs, name)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "grams": [shingle_set(t, n).tobytes() for t in batch["text"]]})

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            apart, linked = [], []
            for x, y in zip(p["x"], p["y"]):
                x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                apart.append(len(x) + len(y) - 2 * both)
                linked.append(both > 0 and den * both >= num * (len(x) + len(y) - both))
            yield p[["a", "b"]].assign(apart=apart, linked=linked)

    sets = docs.join(ids, "id", "left_semi").mapInPandas(full, "id long, grams binary")
    return _saved(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                  .mapInPandas(exact, "a long, b long, apart long, linked boolean")
                  .groupBy("a", "b").agg(F.expr("if(min(apart) = max(apart), min(apart), null)").alias("apart"),
                                         F.bool_or("linked").alias("linked")), f"{name}-compared")


def keep_one_per_group(docs: DataFrame, groups: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stand for their group: those whose id is its
    component's smallest. Rows with a null id stay."""
    others = groups.where(f"{id_col} <> component_id").select(id_col)
    return docs.join(others, id_col, "left_anti")
