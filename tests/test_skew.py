"""A night copied very many times (a third of all rows) is handled exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staymart.operators import dedupe
from staymart.plans import models as M
from staymart.plans import reports as R

SCHEMA = ("listing_id long, date date, available string, reservation_id long, price string, "
          "minimum_nights int, maximum_nights int")


def _calendar(spark, copies: int):
    hot = spark.range(copies).select(
        F.lit(71).cast("long").alias("listing_id"), F.lit(dt.date(2022, 7, 1)).alias("date"),
        F.when(F.col("id") % 3 == 0, F.lit("t")).otherwise(F.lit(" f")).alias("available"),
        F.lit(None).cast("long").alias("reservation_id"),
        F.concat(F.lit("$"), (F.col("id") % 50 + 100).cast("string"), F.lit(".00")).alias("price"),
        F.lit(1).alias("minimum_nights"), F.lit(30).alias("maximum_nights"))
    others = spark.range(2 * copies).select(
        (F.col("id") % 97 + 1000).alias("listing_id"),
        F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") / 97).cast("int")).alias("date"),
        F.lit("t").alias("available"), F.lit(None).cast("long").alias("reservation_id"),
        F.lit("$80.00").alias("price"), F.lit(None).cast("int").alias("minimum_nights"),
        F.lit(None).cast("int").alias("maximum_nights"))
    return hot.unionByName(others)


def test_hot_night_keeps_its_dearest_copy_and_rejects_the_rest(spark):
    copies = 30_000
    cal = _calendar(spark, copies)
    clean = M.stg_calendar(cal)
    hot = clean.where(F.col("listing_id") == 71).collect()
    assert len(hot) == 1 and float(hot[0]["price"]) == 149.0 and hot[0]["is_available"] is True
    dup = R.calendar_rejects(cal).where(F.col("reason") == "duplicate")
    assert dup.count() == cal.count() - clean.count()
    assert dup.where(F.col("listing_id") == 71).count() == copies - 1


def test_copies_expand_in_bounded_chunks(spark):
    df = spark.createDataFrame([("a", 23), ("b", 1), ("c", 7)], "k string, n long")
    out = dedupe.expand_copies(df, "n", per_task=5)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 23, "b": 1, "c": 7}
