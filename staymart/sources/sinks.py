"""Sinks: named views, stored tables, clustered and partitioned writes.

Stored tables are Parquet folders. A model that later models read is written
once and read back, which also cuts its lineage: a lost executor then recomputes
from the stored files, not from the raw sources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name``; the view is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Fully replace the table at ``location`` and return it as read back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)


def as_they_are(df: DataFrame) -> DataFrame:
    return df


def write_clustered(df: DataFrame, location: str, keys: Sequence[str],
                    restore: Callable[[DataFrame], DataFrame] = as_they_are) -> DataFrame:
    """Store ``df`` ordered by ``keys``: range-partitioned, then sorted within each file.

    Files then hold disjoint key ranges and Parquet row-group statistics on the
    leading key are tight, so filters on it skip most of the data. ``restore`` is
    applied to the ordered rows, so wide columns can be packed while they are moved.
    """
    ordered = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return write_table(restore(ordered), location)


def _range_slices(df: DataFrame, partition_col: str, sort_keys: Sequence[str]) -> DataFrame:
    keys = [partition_col, *sort_keys]
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, location: str, partition_col: str, sort_keys: Sequence[str] = (),
                      restore: Callable[[DataFrame], DataFrame] = as_they_are) -> None:
    """Fully replace a table stored with one folder per value of ``partition_col``.

    Rows are range-partitioned by the partition value (then the sort keys), so
    each task writes a contiguous, sorted slice: a small partition is written by
    one task as one file, and a very large one is split over several tasks.
    ``restore`` is applied to the ordered rows.
    """
    shaped = restore(_range_slices(df, partition_col, sort_keys))
    (shaped.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(location))


def replace_partitions(df: DataFrame, location: str, partition_col: str,
                       sort_keys: Sequence[str] = ()) -> None:
    """Replace only the partitions of ``location`` for which ``df`` has rows.

    Uses Spark's dynamic partition overwrite: other partitions are untouched.
    Writing the same rows again gives the same table.
    """
    shaped = _range_slices(df, partition_col, sort_keys)
    (shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(location))


def swap_partitions(df: DataFrame, location: str, partition_col: str, sort_keys: Sequence[str] = ()) -> None:
    """Replace the partitions for which ``df`` has rows, so that a stop can't lose any.

    The complete rows are stored beside the table first. After a stop,
    :func:`finish_swap` replaces the partitions from there.
    """
    pending = write_table(df, _pending(location))
    replace_partitions(pending, location, partition_col, sort_keys)
    _settle(pending, location)


def finish_swap(spark: SparkSession, location: str, partition_col: str, sort_keys: Sequence[str] = ()) -> None:
    """Complete a swap that was stopped; call it before reading a table that swaps maintain."""
    if is_complete(spark, _pending(location)):
        pending = spark.read.parquet(_pending(location))
        if not pending.isEmpty():
            replace_partitions(pending, location, partition_col, sort_keys)
            _settle(pending, location)


def _pending(location: str) -> str:
    return f"{location.rstrip('/')}_pending"


def _settle(pending: DataFrame, location: str) -> None:
    """An empty table says that nothing is pending."""
    pending.sparkSession.createDataFrame([], pending.schema).write.mode("overwrite").parquet(_pending(location))


def rows_of_partitions(stored: DataFrame, updates: DataFrame, column: str) -> DataFrame:
    """Rows of ``stored`` in the partitions whose ``column`` values occur in ``updates``.

    The distinct values are resolved first: partition keys such as nights or hash
    buckets, a set bounded by the table's partitions. The stored table is then read
    with a static partition filter. NULL is matched too.
    """
    values = [r[0] for r in updates.select(column).distinct().toLocalIterator()]
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return stored.where(cond)


def is_complete(spark: SparkSession, location: str) -> bool:
    """Whether the job that wrote the table at ``location`` finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location, "_SUCCESS")
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path))


def table_exists(spark: SparkSession, location: str) -> bool:
    """Whether a stored table (a folder with a success marker or data files) exists."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(hadoop_conf)
    return bool(fs.exists(path)) and len(fs.listStatus(path)) > 0
