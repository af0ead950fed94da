"""Instrument count records (``count_feed``), in batch or as a stream.

Instruments deliver records at least once, so one measurement (sample,
population, time of measurement, count) can arrive several times under new
record ids, and a sample is sometimes measured again later with a different
count. The reductions here are written once and work on a batch DataFrame
and on a streaming one alike:

* :func:`first_arrivals` keeps one record per measurement (the earliest
  delivery);
* :func:`latest_counts` keeps the latest non-null count per sample and
  population.

:func:`panel_releases` tells when a sample's panel became complete, and how its
cells were shared at that moment.

Both are associative "keep the smallest/largest" reductions, so their result
does not depend on how records are split into micro-batches. As streams
they run as stateful aggregations (state held per key in the state store and
checkpointed); :func:`run_keyed_stream` writes each micro-batch's changed keys
to a change log partitioned by batch id, overwriting that batch's folder, so
a batch replayed after a failure replaces its own output instead of adding
to it. :func:`read_change_log` reduces the log to the current row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunotally import schema as S
from immunotally.functions.arith import exact_percentage
from immunotally.functions.stats import normalise_population
from immunotally.sources.tables import is_file

FEED_COLUMNS = tuple(S.COUNT_FEED.fieldNames())
MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_SECONDS = 2 * 3600


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the count records stored as Parquet files under ``path``, with
    the declared schema (a file source cannot infer one). ``path`` may also
    name a single file, which is then streamed from its folder through a
    file-name filter."""
    reader = spark.readStream.schema(S.COUNT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_panel_population(df: DataFrame, name: str = "population") -> DataFrame:
    """Replace ``population`` by its normalised spelling (``name``)."""
    return df.withColumn(name, normalise_population(F.col("population")))


# --- reductions ------------------------------------------------------------------

def first_arrivals(feed: DataFrame) -> DataFrame:
    """One record per measurement, (sample_id, normalised population,
    recorded_at, count) with a null count equal to a null count: the record
    with the smallest ``received_at``, ties to the smallest ``record_id``.
    All columns are returned as stored.

    ``min_by`` aggregates partially before the shuffle, so a measurement
    delivered many times sends one row per task.
    """
    key = [F.col("sample_id"), normalise_population(F.col("population")).alias("_pop"),
           F.col("recorded_at"), F.col("count")]
    record = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    first = F.min_by(record, F.struct("received_at", "record_id")).alias("_r")
    return feed.groupBy(*key).agg(first).select(*[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS])


def latest_counts(feed: DataFrame) -> DataFrame:
    """Latest non-null count per (sample_id, normalised population): the
    record with the largest ``recorded_at``, ties to the largest
    ``record_id``. Columns: ``sample_id, population, count, recorded_at,
    record_id``."""
    rows = with_panel_population(feed.where(F.col("count").isNotNull()))
    winner = F.max_by(F.struct("count", "recorded_at", "record_id"),
                      F.struct("recorded_at", "record_id")).alias("_w")
    return (rows.groupBy("sample_id", "population").agg(winner)
            .select("sample_id", "population", "_w.count", "_w.recorded_at", "_w.record_id"))


def panel_releases(records: DataFrame) -> DataFrame:
    """One row per sample whose five panel populations have all been counted:
    the record that completed the panel, and the sample's total and percentages
    from the latest measurements that had arrived by then.

    Records arrive in the order of ``received_at``, then ``record_id``, in
    whatever order they are read. Null counts are ignored; populations beyond
    the panel count towards the total. Columns: ``sample_id, record_id,
    first_received_at, released_at, total_count`` and the panel's percentages.
    """
    rows = with_panel_population(records.where(F.col("count").isNotNull())).withColumn("arrival", F.struct("received_at", "record_id"))
    firsts = rows.groupBy("sample_id", "population").agg(F.min("arrival").alias("first"))
    in_panel = F.col("population").isin(*S.POPULATIONS)
    released = (firsts.groupBy("sample_id").agg(
        F.count_if(in_panel).alias("counted"), F.max(F.when(in_panel, F.col("first"))).alias("release"), F.min("first").alias("first"))
        .where(F.col("counted") == len(S.POPULATIONS)).select("sample_id", "release", "first"))
    known = latest_counts(rows.join(released, "sample_id").where(F.col("arrival") <= F.col("release")))
    cells = known.groupBy("sample_id").agg(F.sum("count").cast("long").alias("total_count"), *[
        F.max(F.when(F.col("population") == p, F.col("count"))).alias(p) for p in S.POPULATIONS])
    return cells.join(released, "sample_id").select(
        "sample_id", "release.record_id", F.col("first.received_at").alias("first_received_at"),
        F.col("release.received_at").alias("released_at"), "total_count",
        *[exact_percentage(F.col(p), F.col("total_count")).alias(p) for p in S.POPULATIONS])


# --- batch views ------------------------------------------------------------------

def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC hour, whatever the session time
    zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Per normalised population and UTC hour of measurement: records, null
    counts and the sum of the non-null counts (null when all are null).
    Columns: ``population, window_start, n_records, n_null, total_count``."""
    rows = records.select(normalise_population(F.col("population")).alias("population"),
                          hour_start(F.col("recorded_at")).alias("window_start"), "count")
    return rows.groupBy("population", "window_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("count").isNull()).alias("n_null"),
        F.sum("count").cast("long").alias("total_count"))


def late_records(feed: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Records that arrived more than ``after_seconds`` after they were
    measured, with the lag in whole seconds (rounded down). Stateless, so it
    runs unchanged as a side output of a stream."""
    lag = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    return (feed.where(lag > F.lit(after_seconds * 1_000_000))
            .select("record_id", "sample_id", "population", "recorded_at", "received_at",
                    F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def count_mismatches(latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Keys present in both the latest feed counts and the stored counts
    (summed per sample and population) whose counts differ:
    ``sample_id, population, feed_count, stored_count, difference``."""
    stored = counts.groupBy("sample_id", "population").agg(F.sum("count").cast("long").alias("stored_count"))
    feed = latest.select("sample_id", "population", F.col("count").alias("feed_count"))
    both = feed.join(stored, ["sample_id", "population"])
    return (both.where(F.col("feed_count") != F.col("stored_count"))
            .select("sample_id", "population", "feed_count", "stored_count",
                    (F.col("feed_count") - F.col("stored_count")).alias("difference")))


def apply_latest_counts(counts: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored counts with every (sample_id, population) that the feed
    measured replaced by the feed's latest count; other rows are kept.

    A replaced key keeps the smallest stored id it had; a key new to the
    store gets ``max stored id + record_id``, unique because record ids are.
    The largest id is a one-row aggregate joined to every row.
    """
    keys = ["sample_id", "population"]
    stored_ids = counts.groupBy(*keys).agg(F.min("id").alias("_old_id"))
    top = counts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"), F.lit(0).alias("_one"))
    feed = (latest.join(stored_ids, keys, "left").withColumn("_one", F.lit(0))
            .join(F.broadcast(top), "_one")
            .select(F.coalesce("_old_id", F.col("_top") + F.col("record_id")).alias("id"), *keys, "count"))
    kept = counts.join(latest.select(*keys), keys, "left_anti").select("id", *keys, "count")
    return kept.unionByName(feed)


# --- streams ----------------------------------------------------------------------

def run_keyed_stream(reduced: DataFrame, log_path: str, checkpoint: str, trigger_available_now: bool = True,
                     query_name: str | None = None):
    """Run a streaming reduction in update mode, writing each micro-batch's
    changed rows under ``log_path/_batch=<id>``.

    The folder of a batch is overwritten, so a batch replayed after a restart
    leaves exactly one copy. With ``trigger_available_now`` the stream
    processes everything available and stops; the query handle is returned
    either way.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/_batch={batch_id}")

    writer = (reduced.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_change_log(spark: SparkSession, log_path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current row per key of a change log written by
    :func:`run_keyed_stream`: the one from the latest batch."""
    log = spark.read.parquet(log_path)
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("_batch")).alias("_l")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in columns])


def stream_first_arrivals(spark: SparkSession, feed_path: str, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate the feed under ``feed_path`` as a stream (checkpoint and
    change log under ``folder``) and return the deduplicated records. Rerunning
    with the same ``folder`` resumes from the checkpoint."""
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    key = [F.col("sample_id"), normalise_population(F.col("population")).alias("_pop"),
           F.col("recorded_at"), F.col("count").alias("_count")]
    record = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    reduced = stream.groupBy(*key).agg(F.min_by(record, F.struct("received_at", "record_id")).alias("_r"))
    log = f"{folder}/log"
    run_keyed_stream(reduced, log, f"{folder}/checkpoint").awaitTermination()
    current = read_change_log(spark, log, ["sample_id", "_pop", "recorded_at", "_count"], ["_r"])
    return current.select(*[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS])


def stream_latest_counts(spark: SparkSession, feed_path: str, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reduce the feed under ``feed_path`` to the latest count per sample and
    population as a stream (checkpoint and change log under ``folder``)."""
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    log = f"{folder}/log"
    run_keyed_stream(latest_counts(stream), log, f"{folder}/checkpoint").awaitTermination()
    return read_change_log(spark, log, ["sample_id", "population"], ["count", "recorded_at", "record_id"])


def stream_panel_releases(spark: SparkSession, feed_path: str, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Take the feed under ``feed_path`` in as a stream (checkpoint and record
    log under ``folder``) and return the panels released by it. An earlier
    record that is read late still moves a release to where it belongs."""
    records = read_feed_stream(spark, feed_path, max_files_per_trigger).where(F.col("count").isNotNull())
    log = f"{folder}/log"
    run_keyed_stream(records.select("record_id", "sample_id", "population", "count", "recorded_at", "received_at"),
                     log, f"{folder}/checkpoint").awaitTermination()
    return panel_releases(spark.read.parquet(log))
