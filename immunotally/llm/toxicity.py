"""Toxicity with a factorization machine over hashed terms.

A text is the set of its words and of the beginnings of its longer words, so
that inflected and compound forms of an insult share a term with it. Each term
has a weight and a short vector. A text's score adds up the weights of its terms
and the products of their vectors, pair by pair: an insult next to the mention
of a group can weigh more than the two apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunotally.workspace import scratch_folder

#: Buckets that terms are hashed to, and the length of a term's vector.
BUCKETS, FACTORS = 1 << 18, 4
#: Labelled texts that the model learns from at most, steps of the fit, and
#: texts in a step.
EXAMPLES, STEPS, STEP_TEXTS = 20_000, 4000, 256
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """``used`` marks the buckets that count; all others are ignored."""
    used: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def terms_of(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's terms, sorted."""
    words = set(_WORD.findall((text or "").lower()))
    terms = words | {w[:n] + "*" for n in (4, 5, 6) for w in words if len(w) > n}
    return np.unique(np.array([xxhash.xxh32_intdigest(t) for t in terms], dtype=np.int64) % BUCKETS)


def _sums(model: Model, terms: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of each text, and the sum of its terms' vectors. Texts
    follow each other in ``terms``; each is scaled to the same length."""
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    linear = np.bincount(text, model.weights[terms], len(ends))
    own = model.vectors[terms]
    total = np.column_stack([np.bincount(text, own[:, f], len(ends)) for f in range(own.shape[1])]) * scale[:, None]
    squares = np.bincount(text, (own ** 2).sum(axis=1), len(ends)) * scale ** 2
    return model.bias + linear + 0.5 * ((total ** 2).sum(axis=1) - squares), total


def score_texts(model: Model, texts: pd.Series) -> np.ndarray:
    """The probability that each text is toxic."""
    terms = [t[model.used[t]] for t in map(terms_of, texts)]
    if not terms:
        return np.zeros(0)
    raw, _ = _sums(model, np.concatenate(terms), np.cumsum([len(t) for t in terms]))
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _telling(rows: DataFrame, n: tuple[int, int]) -> np.ndarray:
    """Marks the terms whose share among toxic texts differs from the overall
    share by more than chance explains, given how many terms are tried. ``n``
    is the number of clean and of toxic texts."""
    seen = (rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
            .agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1"))
    both = F.col("clean") + F.col("toxic")
    ratio = F.lit(0.0)
    for k, label in enumerate(("clean", "toxic")):
        for count, all_ in ((F.col(label), both), (n[k] - F.col(label), sum(n) - both)):
            ratio += F.when(count > 0, 2 * count * F.log(count * sum(n) / (all_ * n[k]))).otherwise(0.0)
    out = np.zeros(BUCKETS, dtype=bool)
    out[[r["term"] for r in seen.where(ratio > 2 * np.log(max(2, seen.count()))).select("term").collect()]] = True
    return out


def fit(terms: list[np.ndarray], toxic: np.ndarray, used: np.ndarray, seed: int = 7) -> Model:
    """Learns from term sets and 0/1 labels by gradient steps whose size
    shrinks for terms that were often adjusted. All terms are among those that
    ``used`` marks. Without examples of both labels the model gives every text
    the share of toxic ones."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    random = np.random.default_rng(seed)
    bias = float(np.log(share / (1 - share)))
    weights, vectors = np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS))
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS, dtype=bool), bias, weights, vectors)
    vectors[used] = random.normal(0, 0.01, (used.sum(), FACTORS))
    past_w, past_v = np.full(BUCKETS, 1e-3), np.full((BUCKETS, FACTORS), 1e-3)
    for _ in range(-(-STEPS * STEP_TEXTS // len(terms))):
        order = random.permutation(len(terms))
        for at in range(0, len(order), STEP_TEXTS):
            rows = order[at:at + STEP_TEXTS]
            sizes = np.array([len(terms[r]) for r in rows])
            flat, text = np.concatenate([terms[r] for r in rows]), np.repeat(np.arange(len(rows)), sizes)
            raw, total = _sums(Model(used, bias, weights, vectors), flat, np.cumsum(sizes))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[rows]) / len(rows)
            bias -= 0.5 * error.sum()
            ids, where = np.unique(flat, return_inverse=True)
            step = np.bincount(where, error[text], len(ids)) + 1e-4 * weights[ids]
            past_w[ids] += step ** 2
            weights[ids] -= 0.3 * step / np.sqrt(past_w[ids])
            scale = 1 / np.sqrt(np.maximum(sizes, 1))
            slope = (error * scale)[text, None] * (total[text] - vectors[flat] * scale[text, None])
            step = np.column_stack([np.bincount(where, slope[:, f], len(ids)) for f in range(FACTORS)]) \
                + 1e-4 * vectors[ids]
            past_v[ids] += step ** 2
            vectors[ids] -= 0.02 * step / np.sqrt(past_v[ids])
    return Model(used, float(bias), weights, vectors)


def with_labels(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "toxic",
                most: int = EXAMPLES) -> DataFrame:
    """The documents that have a label, for at most ``most`` labels chosen by a
    hash of the id. So few are sent to the documents; no text is shuffled."""
    chosen = (labels.select(id_col, label_col).where(F.col(label_col).isin(0, 1))
              .orderBy(F.xxhash64(id_col), label_col).limit(most))
    return docs.drop(label_col).join(F.broadcast(chosen), id_col)


def learn_toxicity(examples: DataFrame, *, text_col: str = "text", label_col: str = "toxic",
                   most: int = EXAMPLES) -> Model:
    """Learns from labelled texts: from all of them up to ``most``, beyond
    that from ``most`` chosen by a hash of the row. Only terms that tell the
    labels apart reach the driver. Rows without a label are ignored; null texts
    count as empty."""
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [terms_of(t).astype(np.int32) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = (examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"),
                            F.xxhash64(*examples.columns).alias("order")).where("toxic in (0, 1)"))
    least = rows.select("order").orderBy("order").limit(most).agg(F.max("order")).first()[0]
    if least is None:
        return fit([], np.zeros(0), np.zeros(BUCKETS, dtype=bool))
    path = scratch_folder(examples.sparkSession, "toxicity")
    rows.where(F.col("order") <= least).mapInPandas(terms, "terms array<int>, toxic int").write.parquet(path)
    chosen = examples.sparkSession.read.parquet(path)
    counts = dict(chosen.groupBy("toxic").count().collect())
    used = _telling(chosen, (counts.get(0, 0), counts.get(1, 0)))

    @F.pandas_udf("binary")
    def telling(found: pd.Series) -> pd.Series:
        return found.map(lambda t: np.asarray(t, dtype="<i4")[used[t]].tobytes())

    kept = chosen.select(telling("terms").alias("terms"), "toxic").toPandas()
    return fit([np.frombuffer(t, "<i4") for t in kept["terms"]], kept["toxic"].to_numpy(dtype=np.float64), used)


def score_toxicity(docs: DataFrame, model: Model, *, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic, in place of any
    column of that name. Null and empty texts get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(shared.value, texts))

    return docs.withColumn(score_col, score(text_col))
