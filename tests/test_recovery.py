"""Stopped swaps, revised streams, and raw sources that need care."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from staymart.functions import parsing
from staymart.sources import readers, schemas, sinks


def _nights(spark, first, last, version):
    days = [dt.date(2022, 7, d) for d in range(first, last + 1)]
    return spark.createDataFrame([(1, d, version) for d in days], "listing_id long, date date, version int")


def test_a_stopped_swap_is_completed_from_the_stored_rows(spark, tmp_path):
    location = str(tmp_path / "fact")
    sinks.write_partitioned(_nights(spark, 1, 10, 1), location, "date")
    # The stop: all rows are stored, only the newest night has been replaced.
    new = _nights(spark, 7, 20, 2)
    sinks.write_table(new, f"{location}_pending")
    sinks.replace_partitions(new.where(F.col("date") == dt.date(2022, 7, 20)), location, "date")
    for _ in range(2):  # a second call finds nothing to do
        sinks.finish_swap(spark, location, "date")
        rows = {r.date.day: r.version for r in spark.read.parquet(location).collect()}
        assert rows == {d: 1 if d < 7 else 2 for d in range(1, 21)}


@pytest.mark.parametrize("price", [12_500_000.0, 0.0005, 80.25])
def test_prices_that_arrive_as_floating_point_numbers(spark, price):
    kinds = ", ".join(f"{f.name} {'double' if f.name == 'price' else f.dataType.simpleString()}"
                      for f in schemas.CALENDAR.fields)
    raw = spark.createDataFrame([(1, None, "t", None, price, None, None)], kinds)
    read = readers.conform(raw, schemas.CALENDAR).select(parsing.parse_money("price")).first()[0]
    assert read == decimal.Decimal(str(price))


def test_a_missing_column_is_named(spark):
    with pytest.raises(readers.MissingColumns, match="listing_id"):
        readers.conform(spark.createDataFrame([(1,)], "date int"), schemas.CALENDAR)


def test_nothing_may_follow_an_amenity_list_or_a_price(spark):
    text = spark.createDataFrame([('["a"]\x85', "12\n", "12\x85x")], "a string, b string, c string")
    row = text.select(F.col("a").rlike(parsing.FLAT_STRING_ARRAY), parsing.parse_money("c")).first()
    assert tuple(row) == (False, None)
