"""Packs documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how to pack, so the plan has the
same size for any corpus:

1. Texts are cut at every full sequence; what is left of each is a piece.
2. Combinations of a few pieces that fill a sequence exactly are listed, and a
   non-negative least squares fit finds how often to use each so that together
   they use up the histogram.
3. The counts are rounded down; the pieces left over are packed greedily, the
   longest first, each time with the longest that still fits.

Pieces are numbered within their length where they lie. A piece finds its
sequence and place from its length and number alone.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immunotally.workspace import scratch_folder

#: Pieces in a combination at most, and rounds of the fit.
DEPTH, FIT_ROUNDS = 4, 40
#: Parts of texts whose ids a Python worker remembers, twice at most, and the characters of such a part.
REMEMBERED, PART_CHARS = 150_000, 40

# Texts of these characters only are split here; all others by the tokenizer.
_LATIN = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
_PLAIN = re.compile(rf"[\t\n\r -~{_LATIN}]*")
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[^\sa-z0-9{_LATIN}]+")
#: The character that stands for a byte in a byte-level vocabulary: itself where
#: it is visible, else the next free one from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SHOWN = {b: 256 + n for n, b in enumerate(_HIDDEN)}


class KnownParts(dict):
    """The ids of parts (words, digits, runs of signs) as bytes of 32-bit
    integers; a part is encoded when it is first asked for. Once full, it keeps
    its parts aside and starts anew, so parts in use stay known and others go."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.aside: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.aside.get(part)
        if ids is None:
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(_SHOWN)
            ids = array("I", [t.id for t in self.tokenize(shown)]).tobytes()
        if len(part) <= PART_CHARS:
            if len(self) >= REMEMBERED:
                self.aside = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.aside = {}


class WordEncoder:
    """Gives the ids that a lower-casing word tokenizer gives for texts, but
    encodes a repeated part once. No token of such a tokenizer spans two parts,
    so the ids of a text are those of its parts."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known = KnownParts(self.tokenizer)

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.frombuffer(b"".join(map(self.known.__getitem__, _PARTS.findall(text.lower()))), dtype="<u4")


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """(lengths, times) for each way to fill a sequence; all pieces are used."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    ways = []
    if left[size]:
        ways.append(([size], int(left[size])))
        left[size] = 0
    options = [[a] * k + [b] * m for k in range(1, DEPTH) for m in range(1, DEPTH - k + 1) for a in range(1, size // k + 1)
               for b in [(size - a * k) // m] if a * k + b * m == size and (a < b or a == b and k == 1) and left[a] and left[b]]
    used = [np.unique(o, return_counts=True) for o in options]
    times, gap = np.zeros(len(options)), left.astype(np.float64)
    for _ in range(FIT_ROUNDS):
        for i, (lengths, n) in enumerate(used):
            step = max(-times[i], float(n @ gap[lengths]) / float(n @ n))
            times[i] += step
            gap[lengths] -= step * n
    for i in np.argsort(-times, kind="stable"):
        lengths, n = used[i]
        most = min(int(times[i]), int((left[lengths] // n).min()))
        if most > 0:
            ways.append((options[i], most))
            left[lengths] -= most * n
    while left.any():
        room, way = size, defaultdict(int)
        fits = np.flatnonzero(left)
        while room and len(fits := fits[fits <= room]):
            length = int(fits[-1])
            way[length] = min(int(left[length]), room // length)
            room -= length * way[length]
            fits = fits[:-1]
        most = min(int(left[length]) // n for length, n in way.items())
        ways.append(([length for length, n in way.items() for _ in range(n)], most))
        for length, n in way.items():
            left[length] -= most * n
    return ways


def _places(ways: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): the pieces of a length that are
    numbered ``first`` to ``last`` (excluded) take one sequence each, from
    ``sequence`` on, at that offset."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in ways:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, *, size: int = 2048, end_id: int = 1, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in it; with
    ``keep_ids`` also ``ids``.

    Every document ends with ``end_id``; null and empty texts are that id
    alone. Rows are packed one by one, so repeated rows and ids, and null ids,
    are no special case. An empty input gives no pieces. ``tokenizer`` is the
    path of a word tokenizer's file, which every executor can read.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last = _encoder(tokenizer), np.uint32(end_id)
        part, numbers = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at:at + 1000]
                rows = []
                for doc, text in zip(some["id"], some["text"].fillna("")):
                    ids = np.append(encoder.encode(text), last)
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, numbers[len(piece)],
                                     piece.view(np.int32) if keep_ids else None))
                        numbers[len(piece)] += 1
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "part", "number", "ids"]
                                   ).astype({"id": "Int64"})
        # a Python worker outlives its task, and there are more of them than running tasks
        encoder.known.forget()
        pa.default_memory_pool().release_unused()

    path = scratch_folder(docs.sparkSession, "pieces")
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInPandas(cut, "id long, start long, length long, ids_crc32 long, doc_tokens long, part int, number long, ids array<int>")
     .write.parquet(path))
    pieces = docs.sparkSession.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # one number per length and part of the input: small enough for every task, so no ids are shuffled
    slot = (F.col("part") * F.lit(size + 1).cast("long") + F.col("length")).alias("slot")
    before = counts.select(slot, F.expr("sum(n) over (partition by length order by part) - n").alias("before"))
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # the plan is small for any corpus: its size follows from ``size`` alone
    places = docs.sparkSession.createDataFrame(
        _places(plan(total, size)), "length long, first long, last long, sequence long, offset long")
    return (pieces.select("*", slot).join(F.broadcast(before), "slot").withColumn("nth", F.col("before") + F.col("number"))
            .join(F.broadcast(places), "length").where("nth >= first and nth < last")
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.col("nth") - F.col("first")).alias("sequence_id"), "offset", *["ids"][:keep_ids]))
