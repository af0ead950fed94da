"""A Merkle manifest: one digest for a whole dataset, and for each row a proof.

Rows are the leaves of one tree per group, in key order. Every run of 16 nodes
has a parent, and the groups' roots are the leaves of one more tree. A changed
row changes the root, and the siblings on a row's way up prove that the row
belongs to it.

Each tree is a log in postorder: a node stands right after its subtree, as if
one writer had appended every node once it was complete. A node's place follows
from the sizes of the subtrees before it, so tasks build their parts of the log
on their own, and siblings are found by their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunotally.workspace import checkpointed, scratch_folder

#: A node has 2 ** BITS children, and a tree LEVELS levels of parents at most.
BITS, LEVELS = 4, 14
#: Characters of a digest.
WIDTH = 64


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row. Each value follows its length in bytes, so that no
    two rows read alike; a null reads ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def log_position(level: int, at: Column, leaves: Column) -> Column:
    """The place, from 0, of the ``at``-th node of a level in the log of a tree
    with so many leaves."""
    seen = F.least(F.shiftleft(at + 1, BITS * level), leaves)
    # of its own level and those below, all nodes over the leaves seen so far are complete
    complete = [F.shiftright(seen + (1 << BITS * k) - 1, BITS * k) for k in range(level + 1)]
    parents = [F.shiftright(at, BITS * k) for k in range(1, LEVELS - level + 1)]
    return sum([*complete, *parents], F.lit(-1).cast("long"))


def _nodes_at(level: int) -> Column:
    """The number of nodes of a level of a tree with ``leaves`` leaves."""
    return F.shiftright(F.col("leaves") + (1 << BITS * level) - 1, BITS * level)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``at``, their place among the rows of their ``tree`` by
    ``key`` and ``digest``, and ``leaves``, the size of the tree.

    A tree may fill many partitions: places are counted within each partition
    and moved by the tree's rows in the partitions before."""
    order = ("tree", "key", "digest")
    ranged = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    parts = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("leaves"))
    return ranged.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _write_log(leaves: DataFrame, folder: str) -> DataFrame:
    """Write all nodes over the leaves (tree, leaves, at, digest) as (tree,
    leaves, level, position, digest), in order of position; return the log."""
    spark = leaves.sparkSession
    nodes = leaves.select("tree", "leaves", "at", "digest")
    for level in range(LEVELS + 1):
        (nodes.select("tree", "leaves", log_position(level, F.col("at"), F.col("leaves")).alias("position"), "digest")
         .repartitionByRange("tree", "position").sortWithinPartitions("tree", "position").write.parquet(f"{folder}/level={level}"))
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        nodes = checkpointed(nodes.where(_nodes_at(level) > 1).groupBy("tree", "leaves", F.shiftright("at", BITS).alias("at"))
                             .agg(F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")))
        if nodes.isEmpty():
            break
    return spark.read.parquet(folder)


def _roots(log: DataFrame) -> DataFrame:
    """(tree, leaves, digest): the last node of each log."""
    return log.groupBy("tree", "leaves").agg(F.max_by("digest", "position").alias("digest"))


def _runs(log: DataFrame, roots: DataFrame) -> DataFrame:
    """(tree, at, run, above, ends) for each run of leaves: its digests, joined,
    and ``above``, the runs on the way up from it, each with the place in it.

    ``roots`` (tree, leaves, above, ends) says what lies above each tree;
    ``ends`` is handed on. A tree of one leaf has no run, only what lies above."""
    def depth_is(level: int) -> Column:
        return (_nodes_at(level) == 1) & ((_nodes_at(level - 1) > 1) if level else F.lit(True))

    roots = roots.withColumn("at", F.lit(0).cast("long"))
    top = max((level for level in range(LEVELS + 1) if not roots.where(depth_is(level)).isEmpty()), default=0)
    parents = roots.where(depth_is(top))
    for level in range(top - 1, -1, -1):
        children = F.sequence(F.shiftleft("at", BITS), F.least(F.shiftleft(F.col("at") + 1, BITS), _nodes_at(level)) - 1)
        siblings = (parents.select("tree", "leaves", "at", F.explode(children).alias("child"))
                    .select("tree", "at", log_position(level, F.col("child"), F.col("leaves")).alias("position"))
                    .join(log.where(F.col("level") == level).select("tree", "position", "digest"), ["tree", "position"])
                    .groupBy("tree", "at").agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("run")))
        runs = parents.join(siblings.select("tree", "at", F.array_join(F.col("run.digest"), "").alias("run")), ["tree", "at"])
        if level == 0:
            return runs.select("tree", "at", "run", "above", "ends").union(
                roots.where("leaves = 1").select("tree", "at", F.lit(None).cast("string"), "above", "ends"))
        places = F.sequence(F.lit(0), (F.length("run") / WIDTH).cast("int") - 1)
        below = runs.select("*", F.explode(places).alias("in_run")).select(
            "tree", "leaves", "ends", _above().alias("above"), (F.shiftleft("at", BITS) + F.col("in_run")).alias("at"))
        parents = checkpointed(below.unionByName(roots.where(depth_is(level))))
    return parents.select("tree", "at", F.lit(None).cast("string").alias("run"), "above", "ends")


def _above() -> Column:
    """The way up from place ``in_run`` of ``run``; ``above`` for a tree of one leaf."""
    return F.when(F.col("run").isNull(), F.col("above")).otherwise(
        F.concat(F.array(F.struct("run", F.col("in_run").cast("int").alias("at"))), "above"))


def prove_rows(rows: DataFrame, *, group_col: str, key_col: str, digest_col: str = "digest", now_col: str = "digest_now") -> DataFrame:
    """Build the manifest over the recorded digests of ``rows``, and check each
    row as it is now against it.

    Returns per row its key, ``leaf`` (the recorded digest), ``subroot`` (the
    root of its group), ``root`` (of all), ``proof_sha256`` (of the siblings on
    its way up, left to right, level by level), ``folded_root`` (the root that
    follows from the row's present digest and these siblings) and ``verified``
    (whether that is the root).

    Groups are ordered by their text, byte by byte, null first; rows by key,
    null first, then by digest, so that repeated keys and rows have a place
    too. Other columns are ignored; no rows give no rows.
    """
    folder = scratch_folder(rows.sparkSession, "manifest")
    group = F.col(group_col).cast("string")
    leaves = checkpointed(_numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(key_col).alias("key"),
        F.col(digest_col).alias("digest"), F.col(now_col).alias("now"))))
    log = _write_log(leaves, f"{folder}/groups")
    subroots = checkpointed(_roots(log))
    groups = checkpointed(_numbered(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("leaves").alias("size"))))
    top_log = _write_log(groups, f"{folder}/top")
    top = _roots(top_log)
    in_run = F.col("at").bitwiseAND((1 << BITS) - 1)

    def with_way_up(nodes: DataFrame, runs: DataFrame) -> DataFrame:
        return (nodes.withColumn("nth", F.shiftright("at", BITS)).withColumn("in_run", in_run).drop("at")
                .join(runs.withColumnRenamed("at", "nth"), ["tree", "nth"]).withColumn("above", _above()))

    nothing = F.array().cast("array<struct<run:string,at:int>>")
    over_groups = _runs(top_log, top.select("tree", "leaves", nothing.alias("above"), F.col("digest").alias("ends")))
    ends = F.struct(F.col("digest").alias("subroot"), F.col("ends").alias("root"))
    tops = with_way_up(groups, over_groups).select(F.col("key").alias("tree"), F.col("size").alias("leaves"), "above", ends.alias("ends"))
    way = with_way_up(leaves, checkpointed(_runs(log, checkpointed(tops))))

    def left(step: Column) -> Column:
        return F.substring(step["run"], F.lit(1), step["at"] * WIDTH)

    def right(step: Column) -> Column:
        return F.substring(step["run"], (step["at"] + 1) * WIDTH + 1, F.length(step["run"]))

    siblings = F.array_join(F.transform("above", lambda step: F.concat(left(step), right(step))), "")
    folded = F.aggregate("above", F.col("now"), lambda digest, step: F.sha2(F.concat(left(step), digest, right(step)), 256))
    return (way.select(F.col("key").alias(key_col), F.col("digest").alias("leaf"), "ends.*",
                       F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root"))))
