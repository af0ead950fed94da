"""A store is a folder holding one Parquet table per name (``<name>.parquet``).

Tables that only make sense together can be replaced together: they are written
to a release, a folder below the store, which becomes current by one rename. A
store without releases holds its tables directly.

A large table can be kept in buckets, folders by a hash of a key, so that a
change of few keys rewrites few buckets. Readers see no difference.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The folder of releases, in which each current one is marked by a folder named ``<number>.<release>``.
RELEASES = "_releases"
#: The column naming a row's bucket, as ``<number of buckets>-<bucket>``.
BUCKET = "_bucket"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path for any URI the cluster can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marks(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """The number and name of each release that is or was current, in order."""
    fs, path = _file_system(spark, f"{root.rstrip('/')}/{RELEASES}/current")
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((int(number), release) for number, _, release in (name.partition(".") for name in names))


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table stands now: in the latest release that holds it, or in the store itself."""
    for _, release in reversed(_marks(spark, root)):
        path = table_path(f"{root.rstrip('/')}/{RELEASES}/{release}", name)
        fs, p = _file_system(spark, path)
        if fs.exists(p):
            return path
    return table_path(root, name)


def release_tables(spark: SparkSession, root: str, tables: Mapping[str, tuple[DataFrame, T.StructType | None]]) -> None:
    """Replace tables of a store, given with their schemas, all or none.

    All are written first, beside the present ones; then one rename makes them
    current. After a failure at any point the former tables stand as before.
    Former releases stay for those who still read them.
    """
    release = uuid.uuid4().hex[:12]
    folder = f"{root.rstrip('/')}/{RELEASES}"
    for name, (df, schema) in tables.items():
        write_table(df, f"{folder}/{release}", name, schema, mode="overwrite")
    number = max((n for n, _ in _marks(spark, root)), default=0) + 1
    fs, mark = _file_system(spark, f"{folder}/{release}/mark")
    _, current = _file_system(spark, f"{folder}/current/{number}.{release}")
    if not (fs.mkdirs(mark) and fs.mkdirs(current.getParent()) and fs.rename(mark, current)):
        raise OSError(f"release {release} of {root} could not be made current")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the store at ``root``."""
    return spark.read.parquet(current_path(spark, root, name)).drop(BUCKET)


def bucket_of(key: str, n: int) -> Column:
    """The bucket of a row among ``n``, by the column ``key``."""
    return F.concat(F.lit(f"{n}-"), F.pmod(F.xxhash64(key), F.lit(n)))


def bucket_count(spark: SparkSession, root: str, name: str) -> int | None:
    """In how many buckets the table is kept; None without buckets."""
    fs, path = _file_system(spark, current_path(spark, root, name))
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) and not fs.getFileStatus(path).isFile() else []
    return next((int(n.removeprefix(f"{BUCKET}=").split("-")[0]) for n in names if n.startswith(f"{BUCKET}=")), None)


def read_buckets(spark: SparkSession, root: str, name: str, buckets: list[str]) -> DataFrame:
    """The rows of the given buckets; the others are not read."""
    return spark.read.parquet(current_path(spark, root, name)).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)


def write_buckets(df: DataFrame, root: str, name: str, schema: T.StructType, key: str, n: int, *, only_present: bool) -> None:
    """Write rows to their buckets. With ``only_present``, buckets without a
    row in ``df`` stay as they are; otherwise ``df`` replaces the whole table.

    ``df`` holds the key and an array ``rows`` of the other columns of the table's
    rows with that key, which are sent to their bucket together."""
    dealt = df.select(bucket_of(key, n).alias(BUCKET), key, "rows").repartition(BUCKET).select(BUCKET, key, F.inline("rows"))
    rows = dealt.select(BUCKET, *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_present else "static")
     .partitionBy(BUCKET).parquet(current_path(df.sparkSession, root, name)))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the store holds the table."""
    fs, path = _file_system(spark, current_path(spark, root, name))
    return bool(fs.exists(path))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    Columns are matched by name, so order does not matter and extra columns
    are dropped. A missing column is an error naming it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, root: str, name: str, schema: T.StructType | None, mode: str = "append") -> None:
    """Write ``df`` to the store's table ``name`` under the declared schema
    (``None`` writes the columns as they are).

    ``append`` creates the table when it is absent; ``overwrite`` replaces it.
    A DataFrame that reads the table it overwrites must be checkpointed
    first, as the merge jobs do.
    """
    out = df if schema is None else conform(df, schema)
    out.write.mode(mode).parquet(current_path(df.sparkSession, root, name))


def copy_tables(spark: SparkSession, source: str, dest: str, names) -> None:
    """Copy tables from one store to another, for example to take a writable
    snapshot of a read-only store before merging into it."""
    for name in names:
        read_table(spark, source, name).write.mode("overwrite").parquet(current_path(spark, dest, name))


def register_views(spark: SparkSession, root: str, names) -> None:
    """Register the store's tables as temporary views under their names, so
    that ``spark.sql`` can query them by name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
