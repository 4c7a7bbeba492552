"""What hosts could earn more with: unsellable gaps, prices against the market, amenities that pay, and why revenue moves.

All of them work on the clean calendar. Nights are compared with running sums and maxima within a
listing, or with small tables per market, never with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators import temporal
from staymart.plans import models as M
from staymart.plans.reports import money_sum, zero_money

# Nights before and after a change that its effect is measured on.
EFFECT_NIGHTS = 30
# Months whose revenue is compared by default.
PAST_MONTH, RECENT_MONTH = dt.date(2021, 7, 1), dt.date(2022, 7, 1)


# ---------------------------------------------------------------- gaps nobody can book

def unsellable_gaps(stg_cal: DataFrame) -> DataFrame:
    """Runs of available nights that no stay can cover, with the asking price left unsold.

    A stay may start on any available night whose run of available nights is long enough for
    that night's minimum, and lasts as long as the run and the night's maximum allow. A night is
    covered when the latest end of all stays that start on or before it reaches it, so one
    running maximum per listing decides, without listing the nights of every stay.
    """
    free = stg_cal.where(F.col("is_available") & F.col("date").isNotNull())
    tagged = temporal.runs(free, "listing_id", "date")
    remaining = temporal.remaining_in_run("listing_id", "island", "date")
    stay = F.least(F.col("remaining"), F.coalesce(F.col("maximum_nights").cast("long"), F.col("remaining")))
    can_start = stay >= F.coalesce(F.col("minimum_nights"), F.lit(1))
    last_night = F.when(can_start, F.date_add("date", (stay - 1).cast("int")))
    so_far = Window.partitionBy("listing_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = tagged.withColumn("remaining", remaining).withColumn("covered_until", F.max(last_night).over(so_far))
    unsold = covered.where(F.col("covered_until").isNull() | (F.col("covered_until") < F.col("date")))
    gaps = temporal.runs(unsold.drop("island"), "listing_id", "date").groupBy("listing_id", "island").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count(F.lit(1)).alias("nights"),
        money_sum().alias("asking_value"))
    return gaps.drop("island")


# ---------------------------------------------------------------- prices against the market

def with_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Add the exact median of ``value`` per group of ``keys``, as a double; NULLs don't count.

    All of it are windows over one sort that can spill, so a large group doesn't have to fit
    into memory, and the rows are neither computed twice nor joined with their medians.
    """
    group = Window.partitionBy(*keys)
    at = F.row_number().over(group.orderBy(F.col(value).asc_nulls_last()))
    ranked = df.withColumn("_at", at).withColumn("_all", F.count(value).over(group))
    # The middle value, or the middle two, are the first ones whose place reaches these.
    lower = F.min(F.when(2 * F.col("_at") >= F.col("_all"), F.col(value))).over(group)
    upper = F.min(F.when(2 * F.col("_at") > F.col("_all"), F.col(value))).over(group)
    return ranked.withColumn(name, (lower.cast("double") + upper.cast("double")) / 2).drop("_at", "_all")


def listing_markets(stg_list: DataFrame) -> DataFrame:
    """Neighborhood and room type of every listing that has both.

    Of several rows of one listing, the smallest known value counts.
    """
    both = stg_list.groupBy("listing_id").agg(F.min("neighborhood").alias("neighborhood"),
                                              F.min("room_type").alias("room_type"))
    return both.where(F.col("neighborhood").isNotNull() & F.col("room_type").isNotNull())


def listing_price_vs_market_monthly(stg_cal: DataFrame, stg_list: DataFrame) -> DataFrame:
    """Per listing and month, its prices and booking rate against its market's.

    A market is a neighborhood and room type. ``price_index`` is the mean of each night's price in
    percent of the market's median price of that night: far above 100 with fewer bookings than
    the market means overpriced, far below with more bookings underpriced.
    """
    # The smallest listing of a market stands for it, so that nights carry a number and no names.
    same_market = Window.partitionBy("neighborhood", "room_type")
    listings = listing_markets(stg_list).withColumn("market", F.min("listing_id").over(same_market))
    nights = stg_cal.where(F.col("date").isNotNull()).select(
        "listing_id", "date", F.when(F.col("price") > 0, F.col("price")).alias("price"), M.booked().alias("booked")) \
        .join(listings.select("listing_id", "market"), "listing_id")
    index = 100 * F.col("price").cast("double") / F.col("market_price")
    per_listing = with_median(nights, ["market", "date"], "price", "market_price").groupBy(
        "listing_id", "market", M.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.avg(index).alias("price_index"), F.count_if("booked").alias("booked"))
    of_market = Window.partitionBy("market", "month")
    compared = per_listing.withColumn("market_booked_share", F.sum("booked").over(of_market) / F.sum("nights").over(of_market))
    return compared.join(listings.drop("market"), "listing_id").select(
        "listing_id", "month", "neighborhood", "room_type", "nights", "price_index",
        (F.col("booked") / F.col("nights")).alias("booked_share"), "market_booked_share")


# ---------------------------------------------------------------- amenities that pay

def _running_totals() -> list[Column]:
    """Totals of a listing's nights up to each row, in the order of days."""
    up_to = Window.partitionBy("listing_id").orderBy("day", "is_mark").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return [F.count("booked").over(up_to).alias("nights"), F.count_if("booked").over(up_to).alias("booked_nights"),
            F.count("price").over(up_to).alias("priced"), F.coalesce(F.sum("price").over(up_to), F.lit(0)).alias("paid")]


def nights_around(stg_cal: DataFrame, events: DataFrame, days: int = EFFECT_NIGHTS) -> DataFrame:
    """``events`` (listing_id, changed_on, ...) with ``before`` and ``after``: totals of the nights on each side.

    Three marks per event are sorted in among the listing's nights: the day before the first
    night that counts, the last day before the change, and the last day that counts. Running totals at
    the marks give both sides as differences, whatever the number of nights and overlapping events.
    """
    nights = stg_cal.where(F.col("date").isNotNull()).select(
        "listing_id", F.col("date").alias("day"), F.lit(0).alias("is_mark"), M.booked().alias("booked"), "price")
    offsets = F.array(F.lit(-days - 1), F.lit(-1), F.lit(days - 1))
    marks = events.select("listing_id", F.struct(*events.columns).alias("event"),
                          F.posexplode(offsets).alias("mark", "offset")).select(
        "listing_id", F.date_add("event.changed_on", F.col("offset")).alias("day"), F.lit(1).alias("is_mark"), "mark", "event")
    totals = nights.unionByName(marks, allowMissingColumns=True).select(
        "listing_id", "is_mark", "mark", "event", F.struct(*_running_totals()).alias("t")).where("is_mark = 1")
    at = totals.groupBy("listing_id", F.col("event.changed_on").alias("changed_on")).agg(
        F.first("event").alias("event"), *[F.max(F.when(F.col("mark") == i, F.col("t"))).alias(f"t{i}") for i in range(3)])

    def between(start: str, end: str) -> Column:
        return F.struct(*[(F.col(end)[c] - F.col(start)[c]).alias(c) for c in ("nights", "booked_nights", "priced", "paid")])

    return at.select("event.*", between("t0", "t1").alias("before"), between("t1", "t2").alias("after"))


def amenity_added_effect(stg_cal: DataFrame, change_events: DataFrame) -> DataFrame:
    """Per amenity, booking rate and price in the 30 nights before and after listings added it.

    Every addition weighs the same. Additions without nights on both sides are left out, and prices
    are averaged over the additions that have some on both sides.
    """
    added = change_events.where(F.size("added") > 0).select("listing_id", "changed_on", "added")
    sides = nights_around(stg_cal, added).where("before.nights > 0 and after.nights > 0")

    def share(side: str) -> Column:
        return F.col(f"{side}.booked_nights") / F.col(f"{side}.nights")

    def price(side: str) -> Column:
        mean = F.try_divide(F.col(f"{side}.paid").cast("double"), F.col(f"{side}.priced"))
        return F.when((F.col("before.priced") > 0) & (F.col("after.priced") > 0), mean)

    return sides.select(F.explode("added").alias("amenity"), share("before").alias("bb"), share("after").alias("ba"),
                        price("before").alias("pb"), price("after").alias("pa")).groupBy("amenity").agg(
        F.count(F.lit(1)).alias("additions"), F.avg("bb").alias("booked_before"), F.avg("ba").alias("booked_after"),
        F.avg("pb").alias("price_before"), F.avg("pa").alias("price_after"))


# ---------------------------------------------------------------- why revenue moves

def neighborhood_revenue_change_drivers(stg_cal: DataFrame, stg_list: DataFrame, past: dt.date = PAST_MONTH,
                                        recent: dt.date = RECENT_MONTH) -> DataFrame:
    """Each neighborhood's booked revenue in two months, and what its change comes from.

    The change of a listing that has no nights in one of the months is due to its coming or going.
    Otherwise nights sold more or fewer count at the past average price and the rest is due to
    price; where nothing was sold in one of the months, all is due to nights. The parts add up to the change.
    """
    month = M.month_of()
    sold = M.booked() & F.col("price").isNotNull()
    sides = []
    for name, first_day in (("past", past), ("recent", recent)):
        here = month == F.lit(first_day)
        sides += [F.count_if(here).alias(f"rows_{name}"), F.count_if(here & sold).alias(f"n_{name}"),
                  F.coalesce(F.sum(F.when(here & sold, F.col("price"))), zero_money()).alias(f"r_{name}")]
    per_listing = stg_cal.where(month.isin(past, recent)).groupBy("listing_id").agg(*sides)
    placed = M.listing_baselines(stg_list).where(F.col("neighborhood").isNotNull()).select("listing_id", "neighborhood")

    change = (F.col("r_recent") - F.col("r_past")).cast("double")
    by_nights = F.try_divide((F.col("n_recent") - F.col("n_past")) * F.col("r_past").cast("double"), F.col("n_past"))
    cause = (F.when(F.col("rows_past") == 0, "new").when(F.col("rows_recent") == 0, "lost")
             .when((F.col("n_past") == 0) | (F.col("n_recent") == 0), "nights").otherwise("both"))
    parts = per_listing.join(placed, "listing_id").select(
        "neighborhood", "r_past", "r_recent", cause.alias("cause"), change.alias("change"), by_nights.alias("by_nights"))

    def total(*cases: tuple[str, Column]) -> Column:
        value = F.lit(0.0)
        for name, part in cases:
            value = F.when(F.col("cause") == name, part).otherwise(value)
        return F.sum(value)

    return parts.groupBy("neighborhood").agg(
        money_sum("r_past").alias("revenue_past"), money_sum("r_recent").alias("revenue_recent"),
        total(("new", F.col("change"))).alias("from_new"), total(("lost", F.col("change"))).alias("from_lost"),
        total(("nights", F.col("change")), ("both", F.col("by_nights"))).alias("from_nights"),
        total(("both", F.col("change") - F.col("by_nights"))).alias("from_price"))
