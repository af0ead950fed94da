"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunotally.workspace import checkpoint_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Alternates two star steps until nothing changes: each node points its
    larger neighbours, then its smaller ones, at the smallest node it knows.
    Chains shrink by a factor each time, so the number of steps grows with
    the logarithm of the longest chain. No step gathers a component in one
    place. Links with a null end are ignored; an empty input gives no rows.
    """
    checkpoint_folder(links.sparkSession)
    stars = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        stars = (large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(least).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(stars.select("lo", F.col("lo").alias("same")).distinct()))
