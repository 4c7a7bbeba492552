"""How far back a later calendar extract reaches, to choose how many days a refresh must rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.plans import models as M
from staymart.plans.reports import zero_money
from staymart.plans.stores import DEFAULT_LOOKBACK_DAYS


def late_change_window(calendar: DataFrame, extract: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Nights and booked revenue that merging an extract changes, by days before the last known night.

    ``days_back`` is negative for nights after the last one, and NULL for nights without a date.
    ``refreshed`` says whether a refresh of the trailing ``lookback_days`` rebuilds such nights: changes
    where it is FALSE are missed. Both states of a night come from one aggregate over the raw
    rows of both extracts, so the calendar is read and shuffled once.
    """
    rank = F.struct(*M.CALENDAR_RANKING)
    rows = M.parse_calendar(calendar).withColumn("_known", F.lit(True)).unionByName(
        M.parse_calendar(extract).withColumn("_known", F.lit(False)))
    # The best copy of a night is the greatest ranking, with and without the extract.
    nights = rows.groupBy("listing_id", "date").agg(F.max(F.when(F.col("_known"), rank)).alias("old"), F.max(rank).alias("new"))
    changed = nights.where(~F.col("old").eqNullSafe(F.col("new")))

    def revenue(state: str) -> Column:
        paid = F.sum(F.when(F.col(f"{state}.reservation_id").isNotNull(), F.col(f"{state}.price")))
        return F.coalesce(paid, zero_money())

    last = calendar.where(F.col("listing_id").isNotNull()).agg(F.max("date")).first()[0]
    days_back = F.date_diff(F.lit(last).cast("date"), "date")
    return changed.groupBy(days_back.alias("days_back")).agg(
        F.count(F.lit(1)).alias("changed_nights"), F.count_if(F.col("old").isNull()).alias("added_nights"),
        revenue("old").alias("revenue_before"), revenue("new").alias("revenue_after")).withColumn(
        "refreshed", F.coalesce(F.col("days_back") <= lookback_days, F.lit(False)))
