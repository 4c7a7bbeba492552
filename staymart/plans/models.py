"""The ten lodging models: staging, intermediate, core and reporting.

Each model is a pure function from DataFrames to a DataFrame and does no I/O;
sinks live in :mod:`staymart.sources.sinks` and the build order in
:mod:`staymart.plans.build`.

    listings            -> stg_listings -> dim_listings
    calendar            -> stg_calendar
    amenities_changelog -> stg_amenities_changelog -> int_amenities_changelog_spanned
    stg_calendar + stg_listings + spans -> int_daily_listing_amenities
    stg_calendar + daily amenities + dim_listings -> fct_daily_listing_performance
    fct -> rpt_amenity_revenue_monthly, rpt_neighborhood_pricing_change,
           rpt_picky_renter_longest_stay
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions import arithmetic as A
from staymart.functions import parsing as P
from staymart.operators import dedupe, temporal
from staymart.operators.packing import ItemCodes

# Default comparison dates of the neighborhood price report.
DEFAULT_PAST = dt.date(2021, 7, 12)
DEFAULT_RECENT = dt.date(2022, 7, 11)

# The tracked amenities, as lower-case whole items, and the flag each one sets.
TRACKED_AMENITIES = (
    ("air conditioning", "has_ac"),
    ("lockbox", "has_lockbox"),
    ("first aid kit", "has_first_aid_kit"),
)

# Room types the listing checks accept, compared exactly.
ACCEPTED_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

CALENDAR_COLUMNS = ("listing_id", "date", "is_available", "reservation_id", "price",
                    "minimum_nights", "maximum_nights")

# Ranking of the copies of one calendar night: highest price, then larger
# reservation id, TRUE before FALSE, larger minimum and maximum; NULLs last.
CALENDAR_RANKING = ("price", "reservation_id", "is_available", "minimum_nights", "maximum_nights")

FACT_COLUMNS = ("date", "listing_id", "neighborhood", "reservation_id", "is_available", "price",
                "minimum_nights", "maximum_nights", "amenities", "has_ac", "has_lockbox",
                "has_first_aid_kit")


# ---------------------------------------------------------------- staging

def stg_listings(listings: DataFrame) -> DataFrame:
    """Rename the snapshot's columns, parse the baseline price, drop rows without an id.

    Repeated ids are kept; every other value passes through unchanged.
    """
    return listings.where(F.col("id").isNotNull()).select(
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "host_id",
        "host_name",
        F.col("host_since").alias("host_since_ts"),
        "host_location",
        "host_verifications",
        "neighborhood",
        "property_type",
        "room_type",
        F.col("accommodates").alias("capacity_accommodated"),
        F.col("bathrooms_text").alias("bathrooms"),
        "bedrooms",
        "beds",
        "amenities",
        P.parse_money("price").alias("listing_price"),
        F.col("number_of_reviews").alias("review_count"),
        F.col("first_review").alias("first_review_date"),
        F.col("last_review").alias("last_review_date"),
        F.col("review_scores_rating").alias("listing_ratings"),
    )


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse availability and price of every raw calendar row with a listing id."""
    return calendar.where(F.col("listing_id").isNotNull()).select(
        "listing_id",
        "date",
        P.parse_flag("available").alias("is_available"),
        "reservation_id",
        P.parse_money("price").alias("price"),
        "minimum_nights",
        "maximum_nights",
    )


def best_night(parsed: DataFrame) -> DataFrame:
    """One row per (listing_id, date) of parsed calendar rows, by the calendar ranking."""
    best = dedupe.keep_greatest(parsed, ["listing_id", "date"], CALENDAR_RANKING)
    return best.select(*CALENDAR_COLUMNS)


def stg_calendar(calendar: DataFrame) -> DataFrame:
    """Clean the raw calendar and keep one row per listing and night.

    Rows without a listing id are dropped. Copies of a night are resolved by the
    highest parsed price (NULL last), then the larger reservation id, TRUE
    before FALSE, the larger minimum and the larger maximum, NULLs last at each
    step. A NULL date is one value.
    """
    return best_night(parse_calendar(calendar))


def stg_amenities_changelog(changelog: DataFrame) -> DataFrame:
    """Rename ``change_at`` to ``change_ts`` and drop events without a listing id."""
    return changelog.where(F.col("listing_id").isNotNull()).select(
        "listing_id",
        F.col("change_at").alias("change_ts"),
        "amenities",
    )


# ---------------------------------------------------------------- intermediate

def daily_changes(stg_changelog: DataFrame) -> DataFrame:
    """The change kept for each listing and day: the latest, ties to the greater text.

    Columns: listing_id, valid_from (the day), change_ts, amenities (raw text).
    A NULL change time forms its own group with a NULL day.
    """
    days = stg_changelog.select("listing_id", F.to_date("change_ts").alias("valid_from"),
                                "change_ts", "amenities")
    return dedupe.keep_greatest(days, ["listing_id", "valid_from"], ["change_ts", "amenities"])


def spans_from_daily(daily: DataFrame) -> DataFrame:
    """Parse each kept day's list and close its span the day before the next change."""
    parsed = daily.select("listing_id", P.parse_amenity_list("amenities").alias("amenities"),
                          "valid_from")
    return temporal.validity_spans(parsed, "listing_id", "valid_from").select(
        "listing_id", "amenities", "valid_from", "valid_to")


def int_amenities_changelog_spanned(stg_changelog: DataFrame) -> DataFrame:
    """Amenity change events as inclusive daily validity spans per listing.

    A change applies to its whole day; of several changes in a day the latest
    wins. ``valid_to`` is the day before the next change, or 9999-12-31.
    Malformed lists become NULL spans (which later fall back to the baseline).
    """
    return spans_from_daily(daily_changes(stg_changelog))


def listing_baselines(stg_list: DataFrame) -> DataFrame:
    """One row per listing id: neighborhood and parsed baseline amenities.

    Ids are unique in a clean snapshot. Should one repeat, a single row is used
    for enrichment so that joins never multiply nights: the one with a known
    neighborhood, then the smallest neighborhood and amenity text.
    """
    pick = F.min(F.struct(
        F.col("neighborhood").isNull().alias("nb_missing"),
        F.col("neighborhood"),
        F.col("amenities").isNull().alias("am_missing"),
        F.col("amenities"),
    )).alias("_pick")
    one = stg_list.groupBy("listing_id").agg(pick)
    return one.select(
        "listing_id",
        F.col("_pick.neighborhood").alias("neighborhood"),
        P.parse_amenity_list(F.col("_pick.amenities")).alias("baseline_amenities"),
    )


def _in_force(amenities: Column, with_flags: bool, codes: ItemCodes | None = None) -> Column:
    """The list (packed by ``codes``) and, if asked, its three flags as one struct; NULL for a NULL list."""
    fields = [(codes.pack(amenities) if codes else amenities).alias("amenities")]
    if with_flags:
        fields += [P.has_item(amenities, label).alias(flag) for label, flag in TRACKED_AMENITIES]
    return F.when(amenities.isNotNull(), F.struct(*fields))


def with_amenities_in_force(nights: DataFrame, baselines: DataFrame, spans: DataFrame,
                            null_date_uses_baseline: bool, with_flags: bool = False,
                            codes: ItemCodes | None = None) -> DataFrame:
    """Add ``amenities`` (and optionally its flags): the covering span's list, else the baseline.

    An empty span list is kept. A span with a NULL (malformed) list falls back to
    the baseline, not to an earlier span. A NULL date matches no span; whether it
    then takes the baseline is the caller's choice.

    Flags are evaluated once per span and once per baseline, where the lists
    live, and carried to the nights by the joins: nights far outnumber spans, so
    no list is scanned once per night. With ``codes``, lists are packed there too.
    """
    known_spans = (spans.where(F.col("amenities").isNotNull() & F.col("valid_from").isNotNull())
                   .select("listing_id", "valid_from", "valid_to",
                           _in_force(F.col("amenities"), with_flags, codes).alias("_span")))
    base = baselines.withColumn("_base", _in_force(F.col("baseline_amenities"), with_flags, codes)).drop(
        "baseline_amenities")
    joined = nights.join(base, "listing_id", "left")
    joined = temporal.point_in_time(joined, known_spans, "listing_id", "date", "_span")
    chosen = F.coalesce(F.col("_span"), F.col("_base"))
    if not null_date_uses_baseline:
        chosen = F.when(F.col("date").isNotNull(), chosen)
    out = joined.withColumn("_chosen", chosen).withColumn("amenities", F.col("_chosen.amenities"))
    if with_flags:
        for _, flag in TRACKED_AMENITIES:
            out = out.withColumn(flag, F.col(f"_chosen.{flag}"))
    return out.drop("_span", "_base", "_chosen")


def int_daily_listing_amenities(stg_cal: DataFrame, stg_list: DataFrame, spans: DataFrame) -> DataFrame:
    """The amenity list in force for each distinct listing and night of the clean calendar."""
    nights = stg_cal.select("listing_id", "date").distinct()
    baselines = listing_baselines(stg_list).select("listing_id", "baseline_amenities")
    out = with_amenities_in_force(nights, baselines, spans, null_date_uses_baseline=True)
    return out.select("listing_id", "date", "amenities")


# ---------------------------------------------------------------- core

def dim_listings(stg_list: DataFrame) -> DataFrame:
    """Fifteen descriptive listing columns; the parsed price becomes ``baseline_price``."""
    return stg_list.select(
        "listing_id", "listing_name", "host_id", "host_name", "host_since_ts", "host_location",
        "neighborhood", "property_type", "room_type", "capacity_accommodated", "bedrooms", "beds",
        F.col("listing_price").alias("baseline_price"), "review_count", "listing_ratings",
    )


def fct_daily_listing_performance(stg_cal: DataFrame, stg_list: DataFrame, spans: DataFrame,
                                  codes: ItemCodes | None = None) -> DataFrame:
    """Every clean calendar night with neighborhood, amenities in force and three flags.

    Built straight from the clean calendar: it is already unique per listing and
    night, so the separate daily-amenities table would join back one to one.
    Both joins are on ``listing_id``, so one shuffle of the calendar by listing
    serves the listing join and the span join. Orphan nights keep NULL
    neighborhood; a NULL date gets NULL amenities and flags. With ``codes``, the
    lists stay packed, for a caller that shuffles or sorts the nights once more.
    """
    baselines = listing_baselines(stg_list)
    out = with_amenities_in_force(stg_cal, baselines, spans, null_date_uses_baseline=False,
                                  with_flags=True, codes=codes)
    return out.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- reporting

def booked() -> Column:
    """A night is booked when it carries a reservation, whatever its availability."""
    return F.col("reservation_id").isNotNull()


def month_of(date_col: str = "date") -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(date_col), "month")


def rpt_amenity_revenue_monthly(fact: DataFrame) -> DataFrame:
    """Booked revenue per month split by air conditioning in force, with shares.

    Booked means a reservation id is present; availability is not consulted.
    Nights with unknown AC are left out of both segments and the month total.
    """
    rows = fact.where(booked() & F.col("has_ac").isNotNull())
    per = rows.groupBy(month_of().alias("month"), "has_ac").agg(F.sum("price").alias("total_revenue"))
    return revenue_shares(per)


def revenue_shares(per: DataFrame) -> DataFrame:
    """Add each (month, has_ac) segment's month total and exact share to its revenue."""
    w = Window.partitionBy("month")
    out = per.withColumn("monthly_total_revenue", F.sum("total_revenue").over(w))
    return out.select(
        "month", "has_ac", "total_revenue", "monthly_total_revenue",
        A.percent("total_revenue", "monthly_total_revenue").alias("pct_of_monthly_revenue"))


def average(total: str, n: str) -> Column:
    """Average as a double from an exact decimal sum and a count; NULL for no values."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def rpt_neighborhood_pricing_change(fact: DataFrame, past: dt.date = DEFAULT_PAST,
                                    recent: dt.date = DEFAULT_RECENT) -> DataFrame:
    """Per neighborhood, average price on two dates and the percent change of the averages.

    Pairs are listings with a night on both dates (booked or not) and a known
    neighborhood on the past date. Each average skips its own NULL prices.
    """
    pairs = temporal.pair_dates(
        fact, "listing_id", "date", past, recent,
        past_cols=["neighborhood", F.col("price").alias("price_past")],
        recent_cols=[F.col("price").alias("price_recent")],
        past_filter=F.col("neighborhood").isNotNull())
    agg = pairs.groupBy("neighborhood").agg(
        F.count("listing_id").alias("total_listings"),
        F.sum("price_past").alias("_sum_past"), F.count("price_past").alias("_n_past"),
        F.sum("price_recent").alias("_sum_recent"), F.count("price_recent").alias("_n_recent"),
    )
    avg_past = average("_sum_past", "_n_past")
    avg_recent = average("_sum_recent", "_n_recent")
    return agg.select(
        "neighborhood",
        "total_listings",
        avg_past.alias("avg_price_past"),
        avg_recent.alias("avg_price_recent"),
        (avg_recent - avg_past).alias("avg_price_increase"),
        A.percent_change_of_averages("_sum_past", "_n_past", "_sum_recent", "_n_recent")
        .alias("avg_pct_price_change"),
    )


def longest_stays(fact: DataFrame, qualifies: Column) -> DataFrame:
    """Longest continuous bookable stay per listing over qualifying nights.

    An island is a run of qualifying nights on consecutive dates. From each
    qualifying start night the stay is the nights left in its island, capped by
    that night's maximum (no cap when NULL); the start is valid when the stay
    reaches that night's minimum (1 when NULL). One row per listing with a
    valid start. Limits come only from the start night.
    """
    nights = fact.where(F.coalesce(qualifies, F.lit(False)) & F.col("date").isNotNull()).select(
        "listing_id", "date", "minimum_nights", "maximum_nights")
    tagged = temporal.runs(nights, "listing_id", "date")
    remaining = temporal.remaining_in_run("listing_id", "island", "date")
    stays = tagged.select(
        "listing_id",
        F.coalesce(F.col("minimum_nights"), F.lit(1)).alias("min_stay"),
        F.least(remaining, F.coalesce(F.col("maximum_nights").cast("long"), remaining)).alias("stay"),
    )
    return (stays.where(F.col("stay") >= F.col("min_stay"))
            .groupBy("listing_id").agg(F.max("stay").alias("longest_possible_stay")))


def rpt_picky_renter_longest_stay(fact: DataFrame) -> DataFrame:
    """Longest bookable stay per listing over available nights with lockbox and first aid kit."""
    qualifies = (F.col("is_available") & F.col("has_lockbox") & F.col("has_first_aid_kit"))
    return longest_stays(fact, qualifies)
