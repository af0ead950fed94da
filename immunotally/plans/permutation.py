"""A permutation test of responders against non-responders in which every patient
counts once and the five populations are judged together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.operators.reshape import running_total, to_long
from immunotally.workspace import checkpointed

#: A probability's standard error is at most 0.5 / sqrt(RESHUFFLES), 0.002.
RESHUFFLES = 60_000
#: Reshuffles dealt at once, and patients in a block until there are MAX_BLOCKS.
_DEAL, _BLOCK, _MAX_BLOCKS = 1_000, 250, 256
_EQUAL = 1e-9
COLUMNS = "population string, n1 bigint, n2 bigint, superiority double, p_value double, p_adjusted double"


def patient_means(arms: DataFrame, samples: DataFrame) -> DataFrame:
    """``patient_id, responds`` and each panel population's mean percentage, for
    patients with all five populations and a single response."""
    rows = arms.where(F.col("percentage").isNotNull()).join(samples.select("sample_id", "patient_id"), "sample_id")
    # Sums of whole hundredths are exact, so equal means are equal doubles.
    hundredths = F.round(F.col("percentage") * 100).cast("long")
    own = [F.when(F.col("population") == p, hundredths) for p in S.POPULATIONS]
    return (rows.groupBy("patient_id").agg(F.min("response").alias("response"), F.max("response").alias("other"),
                                           *[(F.sum(c) / F.count(c)).alias(p) for p, c in zip(S.POPULATIONS, own)])
            .where(F.col("response") == F.col("other")).dropna(subset=list(S.POPULATIONS))
            .select("patient_id", (F.col("response") == S.RESPONDER).alias("responds"), *S.POPULATIONS))


def _midranks(means: DataFrame) -> DataFrame:
    """The same rows with midranks among all patients in place of the means."""
    long = to_long(means, ["patient_id", "responds"], S.POPULATIONS, "population", "mean")
    sizes = long.groupBy("population", "mean").agg(F.count("*").alias("n"))
    ranked = running_total(sizes, ["population"], "mean", "n", "upto", "all")
    ranks = long.join(ranked.select("population", "mean", (F.col("upto") - (F.col("n") - 1) / 2).alias("rank")), ["population", "mean"])
    return ranks.groupBy("patient_id", "responds").agg(*[F.max(F.when(F.col("population") == p, F.col("rank"))).alias(p) for p in S.POPULATIONS])


def _reshuffled_sums(ranks: DataFrame, sizes: list[int], n1: int, seed: int) -> DataFrame:
    """``reshuffle`` and the sum of the ranks of those dealt a response in it,
    per population.

    Patients lie in blocks of the given sizes. Every block draws, from the same
    random numbers, how many responses each block gets in a reshuffle, and deals
    its own ones among its patients. So no task needs all patients.
    """
    def deal(patients: pd.DataFrame) -> pd.DataFrame:
        block = int(patients["block"].iloc[0])
        own = patients.sort_values("patient_id")[list(S.POPULATIONS)].to_numpy(dtype=float)
        sums = np.zeros((RESHUFFLES, own.shape[1]))
        step = max(1, 2_000_000 // len(own))
        for start in range(0, RESHUFFLES, _DEAL):
            common, private = np.random.default_rng([seed, start]), np.random.default_rng([seed, start, block + 1])
            chosen = common.multivariate_hypergeometric(sizes, n1, size=_DEAL, method="marginals")[:, block]
            for at in range(0, _DEAL, step):
                take = chosen[at:at + step]
                # those with the smallest random keys are dealt a response
                keys = private.random((len(take), len(own)))
                bound = np.sort(keys, axis=1)[np.arange(len(take)), np.maximum(take - 1, 0)]
                dealt = (keys <= bound[:, None]) & (take > 0)[:, None]
                sums[start + at:start + at + len(take)] = dealt.astype(float) @ own
        out = pd.DataFrame(sums, columns=list(S.POPULATIONS))
        out.insert(0, "reshuffle", np.arange(RESHUFFLES))
        return out

    schema = "reshuffle long, " + ", ".join(f"{p} double" for p in S.POPULATIONS)
    # blocks are small but take long: a stated number of partitions keeps them from being put together
    dealt = ranks.repartition(len(sizes), "block").groupBy("block").applyInPandas(deal, schema)
    return dealt.groupBy("reshuffle").agg(*[F.sum(p).alias(p) for p in S.POPULATIONS])


def permutation_test(arms: DataFrame, samples: DataFrame, seed: int = 0) -> DataFrame:
    """One row per panel population: ``population, n1, n2, superiority, p_value,
    p_adjusted``.

    ``superiority`` is the share of pairs of a responder and a non-responder in
    which the responder's mean percentage is larger, equal ones counting half.
    The responses are dealt anew among the patients many times, for all
    populations at once. ``p_value`` is the share of reshuffles with a
    superiority at least as far from one half; ``p_adjusted`` compares with the
    farthest of the five, each in its own standard deviations. Without patients
    on both sides all three are null.
    """
    spark = arms.sparkSession
    means = checkpointed(patient_means(arms, samples))
    sides = means.agg(F.count_if("responds").alias("n1"), F.count_if(~F.col("responds")).alias("n2")).first()
    n1, n2 = sides.n1, sides.n2
    if not n1 or not n2:
        return spark.createDataFrame([(p, n1, n2, None, None, None) for p in S.POPULATIONS], COLUMNS)

    n_blocks = min(_MAX_BLOCKS, -(-(n1 + n2) // _BLOCK))
    ranks = checkpointed(_midranks(means).withColumn("block", F.pmod(F.xxhash64("patient_id"), F.lit(n_blocks)).cast("int")))
    found = ranks.agg(*[F.sum(F.when(F.col("responds"), F.col(p))).alias(p) for p in S.POPULATIONS],
                      *[F.var_samp(p).alias(f"var_{p}") for p in S.POPULATIONS]).first()
    filled = {r.block: r["count"] for r in ranks.groupBy("block").count().collect()}  # at most _MAX_BLOCKS rows
    sums = _reshuffled_sums(ranks, [filled.get(b, 0) for b in range(n_blocks)], n1, seed)

    def distance(rank_sum: Column, p: str) -> Column:
        """How far a sum of ranks lies from its mean, in standard deviations over all reshuffles."""
        spread = (found[f"var_{p}"] * n1 * n2 / (n1 + n2)) ** 0.5
        return F.abs(rank_sum - n1 * (n1 + n2 + 1) / 2) / spread if spread else F.lit(0.0)

    far = sums.select(*[distance(F.col(p), p).alias(p) for p in S.POPULATIONS]).withColumn("farthest", F.greatest(*S.POPULATIONS))
    shares = []
    for p in S.POPULATIONS:
        least = distance(F.lit(found[p]), p) - _EQUAL
        superiority = (found[p] - n1 * (n1 + 1) / 2) / (n1 * n2)
        shares.append(F.struct(F.lit(p).alias("population"), F.lit(n1).cast("long").alias("n1"), F.lit(n2).cast("long").alias("n2"),
                               F.lit(superiority).alias("superiority"), F.avg((F.col(p) >= least).cast("int")).alias("p_value"),
                               F.avg((F.col("farthest") >= least).cast("int")).alias("p_adjusted")))
    return far.agg(F.array(*shares).alias("rows")).select(F.inline("rows"))
