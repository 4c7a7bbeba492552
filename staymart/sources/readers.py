"""Readers for the raw sources.

Each reader takes a Parquet location (file or folder) and returns a DataFrame
with exactly the declared columns and types. Column names match case-blind,
as the sources may spell them in upper case. A column whose stored type differs
from the declared one is cast; text-parsed columns (``available``, ``price``)
accept text, boolean or number and become text for the cleaners.

Only the file footer is consulted to plan the casts, so the read stays a plain
Parquet scan: Catalyst still pushes filters and prunes columns into it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staymart.sources import schemas


class MissingColumns(ValueError):
    """A source lacks declared columns."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns from ``df``, cast to the declared types.

    A declared column that the data lacks is an error that names it and its ``table``:
    reading it as NULL would silently empty every model that needs it.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumns(f"{table} lacks the columns {', '.join(missing)}; found: {', '.join(df.columns)}")
    return df.select(*[_cast(present[f.name.lower()], f) for f in schema.fields])


def _cast(found: T.StructField, declared: T.StructField) -> Column:
    column = F.col(f"`{found.name}`")
    if declared.name == "price" and isinstance(found.dataType, (T.FloatType, T.DoubleType)):
        # As text, large and tiny floating-point numbers would turn into "1.25E7".
        column = column.try_cast("decimal(38,9)")
    return column.cast(declared.dataType).alias(declared.name)


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table and conform it to ``schema``."""
    name = os.path.basename(location.rstrip("/")).removesuffix(".parquet")
    return conform(spark.read.parquet(location), schema, name)


def read_listings(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.LISTINGS)


def read_calendar(spark: SparkSession, location: str) -> DataFrame:
    """The raw calendar, the largest source."""
    return read_table(spark, location, schemas.CALENDAR)


def read_changelog(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.AMENITIES_CHANGELOG)


def read_calendar_delta(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.CALENDAR_DELTA)


def table_location(source_dir: str, name: str) -> str:
    """Where a source table lives under a folder of ``<name>.parquet`` tables."""
    return os.path.join(source_dir, f"{name}.parquet")


@dataclass(frozen=True)
class RawSources:
    """The raw inputs of the lodging models."""

    listings: DataFrame
    calendar: DataFrame
    changelog: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> RawSources:
    """Read listings, calendar and the amenity change log from one folder."""
    return RawSources(
        listings=read_listings(spark, table_location(source_dir, "listings")),
        calendar=read_calendar(spark, table_location(source_dir, "calendar")),
        changelog=read_changelog(spark, table_location(source_dir, "amenities_changelog")),
    )


def column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the raw sources that is declared or found, as ``present``, ``missing`` or ``undeclared``.

    Names match whatever their case. Only the tables' schemas are read. Undeclared columns do no harm; a missing
    one stops every build before it writes anything, with an error that names the table and the column.
    """
    rows = []
    for table, schema in schemas.BY_TABLE.items():
        declared = {name.lower() for name in schema.fieldNames()}
        found = {name.lower() for name in spark.read.parquet(table_location(source_dir, table)).columns}
        rows += [(table, name, "present" if name in declared & found else "missing" if name in declared else "undeclared")
                 for name in sorted(declared | found)]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")
