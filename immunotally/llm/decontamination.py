"""Finds passages of test items in training documents, edited copies included.

Runs of words that are rare in the corpus are the seeds: where a document and
an item share one, the item is aligned with the words around it. The alignment
(Smith-Waterman) allows for changed, added and missing words, so its score
tells a reworked copy from a chance match.

Rarity comes from how often each word occurs in the whole corpus, not from how
many documents hold the run itself. An item that leaked into a third of all
documents therefore keeps its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunotally.llm.shingles import ngram_hashes, word_hashes

#: Words in a seed: three where these are rare together, else six, or all of a shorter item.
SEED_WORDS = (3, 4, 5, 6)
#: A run is rare when words drawn at random make it less often than this.
RARE = 1e-8
#: Test items that one pass over the documents looks for.
ITEMS_PER_PASS = 50_000
#: Points that a copy needs at least, whatever its share; of an item too short for them, nearly all it can have.
LEAST_POINTS, NEARLY_ALL = 8, 0.9
#: Points for an equal word, a different word, and a word without partner.
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5


#: Leaves the leading 20 bits of a hash.
_SHIFT = np.uint64(44)


def _filter(hashes: np.ndarray) -> np.ndarray:
    """Marks the leading bits that occur among the hashes; most others of a
    document fail here, before they are looked up."""
    out = np.zeros(1 << 20, dtype=bool)
    out[hashes >> _SHIFT] = True
    return out


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower(), signs=False)


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with at least three words, as word hashes, in blocks."""
    rows = benchmark.select(F.col(id_col).cast("long"), text_col).where(f"{id_col} is not null and {text_col} is not null")
    block = []
    for item, text in rows.distinct().toLocalIterator():
        words = _words(text)
        if len(words) >= SEED_WORDS[0]:
            block.append((item, words))
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    if block:
        yield block


def _word_shares(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The share of each of the sorted ``words`` among all words of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total, n = shared.value, np.zeros(len(shared.value), dtype=np.int64), 0
        maybe = _filter(known)
        for batch in batches:
            for text in batch["text"]:
                own = _words(text)
                n += len(own)
                own = own[maybe[own >> _SHIFT]]
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                np.add.at(total, at[known[at] == own], 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"at": np.append(used, -1), "n": np.append(total[used], n)})

    counts = docs.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(words))
    inner = counts["at"] >= 0
    out[counts["at"][inner]] = counts["n"][inner]
    return out / max(1, counts["n"][~inner].sum())


def _seeds(items: list[tuple[int, np.ndarray]], words: np.ndarray, shares: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each seed length: sorted seed hashes, their item and their place."""
    found: dict[int, list[tuple[np.ndarray, ...]]] = {n: [] for n in SEED_WORDS}
    short, long = SEED_WORDS[0], SEED_WORDS[-1]
    for k, (_, own) in enumerate(items):
        logs = np.log(np.maximum(shares[np.searchsorted(words, own)], 1e-12))
        rare = np.flatnonzero(np.convolve(logs, np.ones(short), mode="valid") <= np.log(RARE))
        found[short].append((ngram_hashes(own, short)[rare], np.full(len(rare), k), rare))
        size = min(long, len(own))
        if size == long or not len(rare):
            grams = ngram_hashes(own, size)
            # only where no short seed lies inside
            at = np.array([i for i in range(len(grams)) if not ((rare >= i) & (rare <= i + size - short)).any()], dtype=np.int64)
            found[size].append((grams[at], np.full(len(at), k), at))
    out = []
    for parts in found.values():
        grams, item, at = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(3))
        order = np.argsort(grams)
        out.append((grams[order].astype(np.uint64), item[order], at[order]))
    return out


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment score of each row of ``items`` (words, 0 where
    a shorter item has ended) with the same row of ``windows``, and the column
    at which it ends."""
    steps = GAP * np.arange(windows.shape[1] + 1)
    score = np.zeros((len(items), windows.shape[1] + 1), dtype=np.float64)
    best, end = np.zeros(len(items)), np.zeros(len(items), dtype=np.int64)
    for word in items.T:
        same = (windows == word[:, None]) & (word != 0)[:, None]
        new = np.maximum(score - GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + np.where(same, MATCH, MISMATCH))
        score = np.maximum.accumulate(new + steps, axis=1) - steps
        at = score.argmax(axis=1)
        top = score[np.arange(len(score)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def _hits(words: np.ndarray, seeds: list[tuple[np.ndarray, ...]], filters: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """(item, start) for each place where an item may stand, once for seeds
    that agree on the place up to an eighth of the item's length."""
    found = []
    for n, (grams, item, at), maybe in zip(SEED_WORDS, seeds, filters):
        if len(words) < n or not len(grams):
            continue
        own = ngram_hashes(words, n)
        some = np.flatnonzero(np.take(maybe, own >> _SHIFT))
        low, high = np.searchsorted(grams, own[some], "left"), np.searchsorted(grams, own[some], "right")
        place = np.repeat(some, high - low)
        if len(place):
            seed = np.arange(len(place)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            found.append(np.column_stack([item[seed], place - at[seed]]))
    if not found:
        return np.zeros((0, 2), dtype=np.int64)
    hits = np.unique(np.concatenate(found), axis=0)
    kept, last, reach = [], -1, 0
    for row, (item, start) in enumerate(hits.tolist()):
        # measured from the last place kept: in repetitive text, hits follow each other without end
        if item != last or start > reach:
            kept.append(row)
            last, reach = item, start + max(1, int(sizes[item]) // 8)
    return hits[kept]


def mark_leaks(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.5, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: an array of (item, start, end, score) for the
    items found in each text, best first. ``start`` and ``end`` count words
    (runs of letters and digits) from 0, the end excluded; ``score`` is the
    alignment's score over that of a perfect copy, ``least`` or more. Short
    items need more, since half of one is often a common phrase.

    Null and empty texts hold no leaks, nor do items with fewer than three
    words. Each item is listed once for a document, at its best place. The
    items are read in blocks of ``ITEMS_PER_PASS``; each block is one pass over
    the documents, which aren't shuffled. A column named ``leaks`` is replaced.
    """
    docs = docs.drop("leaks")
    kind = "array<struct<item:long,start:long,end:long,score:double>>"
    out = docs.withColumn("leaks", F.array().cast(kind))
    text = docs.select(F.col(text_col).alias("text"))
    for block in _items(benchmark, item_col, item_text_col):
        words = np.unique(np.concatenate([w for _, w in block]))
        shared = docs.sparkSession.sparkContext.broadcast((block, _seeds(block, words, _word_shares(text, words))))

        @F.pandas_udf(kind)
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series(_leaks_in(texts, *shared.value, least), dtype=object)

        out = out.withColumn("leaks", F.concat("leaks", leaks(text_col)))
    return out.withColumn("leaks", F.reverse(F.array_sort("leaks", lambda a, b: F.signum(a["score"] - b["score"]).cast("int"))))


def _leaks_in(texts: pd.Series, items: list[tuple[int, np.ndarray]], seeds: list[tuple[np.ndarray, ...]],
              least: float) -> list[list[dict[str, Any]]]:
    sizes = np.array([len(w) for _, w in items])
    needed = np.maximum(least, np.minimum(LEAST_POINTS / (MATCH * sizes), NEARLY_ALL))
    filters = [_filter(grams) for grams, _, _ in seeds]
    out: list[dict[int, dict[str, Any]]] = [{} for _ in texts]
    waiting: dict[int, list[tuple[int, int, int, np.ndarray]]] = {}

    def flush(width: int) -> None:
        jobs = waiting.pop(width)
        table = np.zeros((len(jobs), width), dtype=np.uint64)
        windows = np.zeros((len(jobs), width + 2 * (width // 4 + 2)), dtype=np.uint64)
        for row, (_, item, _, window) in enumerate(jobs):
            table[row, :sizes[item]] = items[item][1]
            windows[row, :len(window)] = window
        for (doc, item, start, _), score, end in zip(jobs, *align(table, windows)):
            score /= MATCH * sizes[item]
            name = items[item][0]
            if score >= needed[item] and score > out[doc].get(name, {"score": 0})["score"]:
                end = start + int(end)
                out[doc][name] = {"item": name, "start": max(0, end - int(sizes[item])), "end": end, "score": float(score)}

    for doc, text in enumerate(texts):
        words = _words(text)
        for item, start in _hits(words, seeds, filters, sizes):
            width = 1 << int(sizes[item] - 1).bit_length()
            begin = max(0, start - sizes[item] // 4 - 2)
            jobs = waiting.setdefault(width, [])
            jobs.append((doc, item, int(begin), words[begin:start + sizes[item] + sizes[item] // 4 + 2]))
            if len(jobs) * width >= 1 << 16:
                flush(width)
    for width in list(waiting):
        flush(width)
    return [list(found.values()) for found in out]
