"""Reading source tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.session import fresh_location


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    The result has no lineage behind its files, so a lost executor costs one
    file read and not the work that led to it.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Latest:
    """A table in the shared folder that is written again and again; only its last version is kept.

    A version is deleted once the next one, which may read it, is complete. So whatever reads
    the table must be finished, or written elsewhere, before the next version is.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back."""
        path = fresh_location(self._spark, self._name)
        df.write.parquet(path)
        self.drop()
        self._path = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the present version."""
        if self._path:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._path = None
