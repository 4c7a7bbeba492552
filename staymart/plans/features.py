"""Training data for price and booking models: per listing and night, only what was known some weeks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators import temporal
from staymart.plans import models as M

#: Days between the moment a prediction is made and the night it is about.
DAYS_AHEAD = 28
#: Days before that moment which recent rates and prices are taken from.
WINDOW_DAYS = 28


def distinct_items(amenities: str) -> Column:
    """Number of distinct items of an amenity list, whatever their case; NULL for an unknown list."""
    items = F.array_distinct(F.transform(amenities, lambda item: F.lower(item)))
    return F.when(F.col(amenities).isNotNull(), F.size(items))


def _seen(key: str, days_ahead: int, days: int | None = None):
    """Rows of the key dated before ``date - days_ahead``: the last ``days`` of them, or all."""
    start = Window.unboundedPreceding if days is None else -days_ahead - days
    return Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(start, -days_ahead - 1)


def listing_night_features(stg_cal: DataFrame, stg_list: DataFrame, spans: DataFrame, days_ahead: int = DAYS_AHEAD,
                           window_days: int = WINDOW_DAYS) -> DataFrame:
    """One row per dated night: whether it is booked, and what was known ``days_ahead`` days before.

    Everything about a listing comes from windows over its own nights. A neighborhood's nights are
    added up by date first, so its window runs over one row per date however many listings it has.
    A value without anything to compute it from is NULL.
    """
    known_on = F.date_sub("date", days_ahead)
    baselines = M.listing_baselines(stg_list).select(
        "listing_id", "neighborhood", distinct_items("baseline_amenities").alias("baseline_items"))
    items = spans.where(F.col("amenities").isNotNull() & F.col("valid_from").isNotNull()).select(
        "listing_id", "valid_from", "valid_to", distinct_items("amenities").alias("items"))
    nights = stg_cal.where(F.col("date").isNotNull()).select(
        "listing_id", "date", M.booked().alias("booked"), F.col("price").cast("double").alias("price")) \
        .join(baselines, "listing_id", "left")

    recent, ever = _seen("listing_id", days_ahead, window_days), _seen("listing_id", days_ahead)
    own = nights.select(
        "*", known_on.alias("known_on"),
        F.avg(F.col("booked").cast("int")).over(recent).alias("booked_share"),
        F.avg("price").over(recent).alias("mean_price"),
        F.date_diff(known_on, F.max(F.when(F.col("booked"), F.col("date"))).over(ever)).alias("days_since_booked"))
    own = temporal.point_in_time(own, items, "listing_id", "known_on", "items")

    per_date = nights.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("booked").alias("b"))
    around = _seen("neighborhood", days_ahead, window_days)
    market = per_date.select("neighborhood", "date", F.try_divide(F.sum("b").over(around), F.sum("n").over(around))
                             .alias("market_booked_share"))
    return own.join(market, ["neighborhood", "date"], "left").select(
        "listing_id", "date", "booked", "booked_share", "mean_price", "market_booked_share", "days_since_booked",
        F.coalesce("items", "baseline_items").alias("amenity_count"))
