"""Near-duplicate vectors by cosine similarity, found with an epsilon grid order.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of
each other. Vectors are sorted by the cells of a grid of that width over the
leading principal directions and cut into blocks. Two blocks whose bounding
boxes lie further apart than the distance are skipped; the others are compared,
vector by vector. Tasks read the blocks they pair from where they were written
once, so the space on disk grows with the vectors and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunotally.llm.components import connected_components
from immunotally.workspace import scratch_folder

#: Vectors in a block.
BLOCK = 4096
#: Directions with a bounding box, and those of them that the grid sorts by.
BOXED, SORTED = 12, 4
#: Vectors that the principal directions are taken from. They decide how much
#: can be skipped, not what is found.
SAMPLE = 20_000


def _directions(vectors: DataFrame) -> np.ndarray:
    """The principal directions of a sample of at most ``SAMPLE`` vectors."""
    rows = vectors.orderBy(F.xxhash64("id")).select("v").limit(SAMPLE).toPandas()["v"]
    sample = np.array(rows.tolist(), dtype=np.float64)
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    _, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(sample.shape[1], -1))
    return axes[:, ::-1][:, :BOXED]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep the nodes that (i, j) connect connected: at most n."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.9, *, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for each vector: how many others have
    a cosine of at least ``cosine`` with it, the smallest id that such links
    reach, and whether the vector is the one to keep of its group.

    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing. All others need one length. Equal vectors are compared
    once and counted as often as they occur. Ids should be unique; rows with a
    null id link with nothing. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    largest = F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))
    good = (F.col("id").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x))
            & (largest > 0) & (largest < float("inf")))
    classes = rows.where(good).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    path = scratch_folder(spark, "vectors")
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if classes.isEmpty():
        return alone
    axes = _directions(classes)
    reach = float(np.sqrt(2 - 2 * cosine))
    # a block keeps the vectors' own precision; they are compared in double precision
    kind = "<f4" if classes.schema["v"].dataType.elementType == T.FloatType() else "<f8"

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _unit(np.array(batch["v"].tolist(), dtype=np.float64))
            at = x @ axes
            # what the leading directions leave is a distance too
            rest = np.sqrt(np.maximum(0, 1 - (at ** 2).sum(axis=1)))
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "v": batch["v"],
                                "cell": list(np.floor(at[:, :SORTED] / reach).astype(np.int32)),
                                "at": list(np.column_stack([at, rest]))})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, count = TaskContext.get().partitionId(), [], 0

        def block(rows_: pd.DataFrame) -> pd.DataFrame:
            at = np.array(rows_["at"].tolist())
            return pd.DataFrame({
                "block": [(part << 32) + count], "ids": [rows_["id"].to_numpy("<i8").tobytes()],
                "copies": [rows_["copies"].to_numpy("<i8").tobytes()],
                "vectors": [np.array(rows_["v"].tolist(), dtype=kind).tobytes()],
                "low": [at.min(axis=0)], "high": [at.max(axis=0)]})

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= BLOCK:
                rows_ = pd.concat(held, ignore_index=True)
                yield block(rows_[:BLOCK])
                held, count = [rows_[BLOCK:]], count + 1
        if sum(map(len, held)):
            yield block(pd.concat(held, ignore_index=True))

    (classes.mapInPandas(project, "id long, copies long, v array<double>, cell array<int>, at array<double>")
     .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
     .mapInPandas(cut, "block long, ids binary, copies binary, vectors binary, low array<double>, high array<double>")
     .write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples(index=False):
                ids_a, ids_b = np.frombuffer(p.ids_a, "<i8"), np.frombuffer(p.ids_b, "<i8")
                copies_a, copies_b = np.frombuffer(p.copies_a, "<i8"), np.frombuffer(p.copies_b, "<i8")
                x = _unit(np.frombuffer(p.vectors_a, kind).reshape(len(ids_a), -1).astype(np.float64))
                y = _unit(np.frombuffer(p.vectors_b, kind).reshape(len(ids_b), -1).astype(np.float64))
                small_x, small_y = x.astype(np.float32), y.astype(np.float32)
                others = np.zeros(len(y), dtype=np.int64)
                for start in range(0, len(x), 1024):
                    # single precision, with room for its error, leaves few rows to compare exactly
                    rough = small_x[start:start + 1024] @ small_y.T >= cosine - 1e-6 * x.shape[1]
                    some = np.flatnonzero(rough.any(axis=1))
                    i, j = np.nonzero(x[start + some] @ y.T >= cosine)
                    i = some[i]
                    if p.block_a == p.block_b:  # a vector is no link of itself
                        i, j = i[i + start != j], j[i + start != j]
                    if not len(i):
                        continue
                    own = ids_a[start:start + 1024]
                    links = np.bincount(i, weights=copies_b[j], minlength=len(own)).astype(np.int64)
                    if p.block_a != p.block_b:
                        others += np.bincount(j, weights=copies_a[start + i], minlength=len(y)).astype(np.int64)
                    names = np.concatenate([own, ids_b])
                    node, root = _forest(i, len(own) + j, len(names))
                    yield pd.DataFrame({"id": np.concatenate([own[links > 0], names[node]]),
                                        "links": np.concatenate([links[links > 0], np.zeros(len(node), np.int64)]),
                                        "other": np.concatenate([own[links > 0], names[root]])})
                if others.any():
                    yield pd.DataFrame({"id": ids_b, "links": others, "other": ids_b})[others > 0]

    compared = _near_blocks(blocks, reach).mapInPandas(compare, "id long, links long, other long")
    compared.write.parquet(f"{path}/links")
    compared = spark.read.parquet(f"{path}/links")
    found = connected_components(compared.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = compared.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    answers = (classes.join(counts, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left")
               .select(F.col("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.where(good).join(answers, "v").select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
        .union(rows.where(~F.coalesce(good, F.lit(False))).select(
            "id", F.lit(0).cast("long"), F.col("id").alias("same"), F.lit(True))))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1)[:, None]  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1)[:, None]


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """The pairs of blocks whose boxes are within ``reach``, each pair once, with
    the columns of both (``_a`` and ``_b``). No block is shuffled: each task pairs
    two parts of the stored blocks."""
    a, b = (blocks.select([F.col(c).alias(f"{c}_{side}") for c in blocks.columns]) for side in "ab")
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.pow(F.greatest(F.lit(0.0), x, y), F.lit(2)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)
    # of (a, b) and (b, a) one is taken by turns, so that all tasks have as much to do
    turn = F.expr("block_a = block_b or (block_a < block_b) = ((block_a + block_a div 4294967296 + block_b + block_b div 4294967296) % 2 = 0)")
    return (a.join(b.hint("shuffle_replicate_nl"), turn & (apart <= reach ** 2 + 1e-9))
            .drop("low_a", "high_a", "low_b", "high_b"))
