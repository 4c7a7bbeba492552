"""Reports and audits over the clean calendar, the change log and the daily fact.

Every report aggregates before it joins: nights are first reduced to one row
per listing (or listing and month) and only then joined to listing attributes,
so the join carries one row per listing instead of one per night.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions import arithmetic as A
from staymart.functions import parsing as P
from staymart.operators import dedupe, temporal
from staymart.plans import models as M

MONEY = P.MONEY_TYPE


def zero_money() -> Column:
    """A money zero, the sum of no values where a report asks for 0."""
    return F.lit(0).cast(MONEY)


# Day the amenity snapshot is taken on by default.
DEFAULT_SNAPSHOT_DAY = dt.date(2022, 1, 15)

# Amenities a picky renter asks for by default.
DEFAULT_REQUIRED_AMENITIES = ("air conditioning", "wifi")


def booked_revenue() -> Column:
    """Price summed over booked nights, NULL prices skipped, 0 when nothing is summed."""
    return F.coalesce(F.sum(F.when(M.booked(), F.col("price"))), zero_money())


def money_sum(col: str = "price") -> Column:
    """Sum of a money column, NULLs skipped, 0 when nothing is summed."""
    return F.coalesce(F.sum(col), zero_money())


# ---------------------------------------------------------------- calendar audits

def reservation_id_reuse(stg_cal: DataFrame) -> DataFrame:
    """Reservation ids used by two or more listings: reservation_id, listings, nights."""
    per_pair = (stg_cal.where(F.col("reservation_id").isNotNull())
                .groupBy("reservation_id", "listing_id").agg(F.count(F.lit(1)).alias("n")))
    per_id = per_pair.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("n").alias("nights"))
    return per_id.where(F.col("listings") >= 2)


def reservation_stays(stg_cal: DataFrame) -> DataFrame:
    """Booked nights grouped into stays, one row per listing and reservation.

    first_night, last_night, nights, revenue (0 when no price), contiguous (no
    missing night inside) and the minimum stay in force on the first night.
    """
    rows = stg_cal.where(F.col("reservation_id").isNotNull() & F.col("date").isNotNull())
    stays = rows.groupBy("listing_id", "reservation_id").agg(
        F.min("date").alias("first_night"),
        F.max("date").alias("last_night"),
        F.count(F.lit(1)).alias("nights"),
        money_sum("price").alias("revenue"),
        F.min_by("minimum_nights", "date").alias("minimum_nights"),
    )
    contiguous = (F.date_diff("last_night", "first_night") + 1) == F.col("nights")
    return stays.select("listing_id", "reservation_id", "first_night", "last_night", "nights",
                        "revenue", contiguous.alias("contiguous"), "minimum_nights")


def stays_below_minimum(stays: DataFrame) -> DataFrame:
    """Stays shorter than the minimum stay in force on their first night (NULL minimum is 1)."""
    short = F.col("nights") < F.coalesce(F.col("minimum_nights"), F.lit(1))
    return stays.where(short).select("listing_id", "reservation_id", "first_night", "nights",
                                     "minimum_nights")


def minimum_stay_compliance_by_host(stays: DataFrame, dim: DataFrame) -> DataFrame:
    """Per host, stays and those shorter than the minimum stay in force on arrival.

    A listing that stands under several hosts counts for each; repeated rows of one host count once.
    """
    short = F.count_if(F.col("nights") < F.coalesce(F.col("minimum_nights"), F.lit(1)))
    per_listing = stays.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"), short.alias("short"))
    held = dim.where(F.col("host_id").isNotNull()).select("host_id", "listing_id").distinct()
    per_host = held.join(per_listing, "listing_id").groupBy("host_id").agg(
        F.sum("n").alias("stays"), F.sum("short").alias("short_stays"))
    return per_host.withColumn("pct_short", A.percent_of_counts("short_stays", "stays"))


def longest_available_run(stg_cal: DataFrame) -> DataFrame:
    """Per listing, the longest run of consecutive available nights and its first night.

    Ties go to the earliest run. Stay limits and amenities are ignored.
    """
    nights = stg_cal.where(F.col("is_available") & F.col("date").isNotNull()).select("listing_id", "date")
    tagged = temporal.runs(nights, "listing_id", "date")
    per_run = tagged.groupBy("listing_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start"))
    best = per_run.groupBy("listing_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("start"))).alias("b"))
    return best.select("listing_id", (-F.col("b.neg_length")).alias("longest_run"),
                       F.col("b.start").alias("run_start"))


def longest_stay_with_amenities(fact: DataFrame,
                                required: Sequence[str] = DEFAULT_REQUIRED_AMENITIES) -> DataFrame:
    """Longest bookable stay per listing over available nights having every required item."""
    qualifies = F.col("is_available") & P.has_all_items("amenities", [r.lower() for r in required])
    return M.longest_stays(fact, qualifies)


def listing_price_spans(stg_cal: DataFrame) -> DataFrame:
    """Maximal runs of consecutive nights of a listing at one unchanged price."""
    priced = stg_cal.where(F.col("date").isNotNull() & F.col("price").isNotNull()).select(
        "listing_id", "date", "price")
    tagged = temporal.change_runs(priced, "listing_id", "date", "price")
    spans = tagged.groupBy("listing_id", "run").agg(
        F.first("price").alias("price"), F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"))
    return spans.select("listing_id", "price", "valid_from", "valid_to",
                        (F.date_diff("valid_to", "valid_from") + 1).cast("long").alias("nights"))


def calendar_coverage_by_listing(calendar: DataFrame) -> DataFrame:
    """Per listing in the raw calendar: rows, distinct nights, first and last night,
    missing nights inside that range and repeated rows.

    Rows are first counted per listing and date (combined on the map side), so a
    night repeated thousands of times reaches the listing step as one row.
    """
    per_day = (calendar.where(F.col("listing_id").isNotNull())
               .groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("n")))
    per_listing = per_day.groupBy("listing_id").agg(
        F.sum("n").alias("raw_rows"),
        F.count("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("_values"),
    )
    missing = (F.date_diff("last_date", "first_date") + 1 - F.col("distinct_dates")).cast("long")
    return per_listing.select(
        "listing_id", "raw_rows", "distinct_dates", "first_date", "last_date",
        missing.alias("missing_dates"), (F.col("raw_rows") - F.col("_values")).alias("repeated_rows"))


def calendar_gaps(stg_cal: DataFrame) -> DataFrame:
    """Every run of missing nights between a listing's first and last calendar night."""
    return temporal.missing_runs(stg_cal, "listing_id", "date")


def duplicate_calendar_conflicts(calendar: DataFrame) -> DataFrame:
    """Repeated raw nights whose copies disagree once parsed: listing_id, date, rows, versions."""
    parsed = M.parse_calendar(calendar.where(F.col("date").isNotNull()))
    per_version = parsed.groupBy(*M.CALENDAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_night = per_version.groupBy("listing_id", "date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_night.where(F.col("versions") >= 2)


def calendar_rejects(calendar: DataFrame) -> DataFrame:
    """Raw calendar rows that cleaning drops or cannot parse, one row per reason.

    Reasons: ``null_listing_id`` (no other reason then), ``unparsed_available``,
    ``unparsed_price`` and ``duplicate`` for every copy of a night beyond the
    one kept. The kept copy is the clean calendar's winner; the others are the
    multiset difference between the night's rows and that winner, computed by
    grouping equal rows, so exact copies are counted, not compared pairwise.
    """
    raw_cols = ["listing_id", "date", "available", "price"]
    raw = calendar.select(*raw_cols, "reservation_id", "minimum_nights", "maximum_nights")
    no_id = F.col("listing_id").isNull()
    reasons = F.array(
        F.when(no_id, F.lit("null_listing_id")),
        F.when(~no_id & P.parse_flag("available").isNull(), F.lit("unparsed_available")),
        F.when(~no_id & P.parse_money("price").isNull(), F.lit("unparsed_price")),
    )
    per_row = raw.select(*raw_cols, F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))
    keyed = raw.where(F.col("listing_id").isNotNull())
    ranked = keyed.select(
        "listing_id", "date",
        P.parse_money("price").alias("_price"), "reservation_id",
        P.parse_flag("available").alias("_available"), "minimum_nights", "maximum_nights",
        F.col("available").alias("_raw_available"), F.col("price").alias("_raw_price"))
    ranking = ["_price", "reservation_id", "_available", "minimum_nights", "maximum_nights"]
    payload = ["_raw_available", "_raw_price"]
    dropped = dedupe.losers(ranked, ["listing_id", "date"], ranking, payload)
    dup = dropped.select("listing_id", "date", F.col("_raw_available").alias("available"),
                         F.col("_raw_price").alias("price"), F.lit("duplicate").alias("reason"))
    return per_row.unionByName(dup)


# ---------------------------------------------------------------- change-log audits

def changelog_superseded_changes(stg_changes: DataFrame) -> DataFrame:
    """Change events dropped because a later change the same day replaced them.

    Exact repeats of a kept change are listed as dropped copies.
    """
    days = stg_changes.select("listing_id", F.to_date("change_ts").alias("day"), "change_ts", "amenities")
    dropped = dedupe.losers(days, ["listing_id", "day"], ["change_ts", "amenities"])
    return dropped.select("listing_id", "change_ts", "amenities")


def changelog_timestamp_ties(stg_changes: DataFrame) -> DataFrame:
    """Changes of one listing at one instant with two or more distinct texts (NULL is a text)."""
    per_text = (stg_changes.where(F.col("change_ts").isNotNull())
                .groupBy("listing_id", "change_ts", "amenities").agg(F.count(F.lit(1)).alias("n")))
    per_instant = per_text.groupBy("listing_id", "change_ts").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("texts"))
    return per_instant.where(F.col("texts") >= 2)


def malformed_amenity_text(stg_list: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """Non-NULL amenity texts of listings and change events that do not parse as a list."""
    def bad(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("amenities").isNotNull() & ~P.is_amenity_array("amenities"))
                .select(F.lit(source).alias("source"), "listing_id", "amenities"))
    return bad(stg_list, "listings").unionByName(bad(stg_changes, "amenities_changelog"))


def amenities_as_of(stg_list: DataFrame, stg_changes: DataFrame, spans: DataFrame,
                    day: dt.date = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """The amenity list in force on ``day`` for every known listing, and where it came from.

    ``source`` is ``span`` for a covering span with a list, else ``baseline``
    for a parsed baseline, else NULL with a NULL list.
    """
    ids = (stg_list.select("listing_id").unionByName(stg_changes.select("listing_id"))
           .where(F.col("listing_id").isNotNull()).distinct())
    covering = (spans.where(F.col("amenities").isNotNull()
                            & (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))
                .select("listing_id", F.col("amenities").alias("_span")))
    base = M.listing_baselines(stg_list).select("listing_id", "baseline_amenities")
    joined = ids.join(covering, "listing_id", "left").join(base, "listing_id", "left")
    source = (F.when(F.col("_span").isNotNull(), F.lit("span"))
              .when(F.col("baseline_amenities").isNotNull(), F.lit("baseline")))
    return joined.select("listing_id", F.coalesce("_span", "baseline_amenities").alias("amenities"),
                         source.alias("source"))


def amenity_change_events(spans: DataFrame) -> DataFrame:
    """Items added and removed by each span relative to the listing's previous span.

    Items compare lower-cased; both lists are distinct and sorted. NULL when
    either span's list is NULL.
    """
    known = spans.where(F.col("valid_from").isNotNull())
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    tagged = known.select("listing_id", "valid_from", "amenities",
                          F.lag("amenities").over(w).alias("_prev"),
                          F.row_number().over(w).alias("_rn"))
    cur = P.lower_distinct_sorted("amenities")
    prev = P.lower_distinct_sorted("_prev")
    either_null = F.col("amenities").isNull() | F.col("_prev").isNull()
    none = F.lit(None).cast("array<string>")
    return tagged.where(F.col("_rn") > 1).select(
        "listing_id", F.col("valid_from").alias("changed_on"),
        F.when(either_null, none).otherwise(F.array_sort(F.array_except(cur, prev))).alias("added"),
        F.when(either_null, none).otherwise(F.array_sort(F.array_except(prev, cur))).alias("removed"),
    )


def merged_amenity_spans(spans: DataFrame) -> DataFrame:
    """Neighbouring spans of a listing with identical lists merged into one."""
    known = spans.where(F.col("valid_from").isNotNull())
    return temporal.merge_equal_neighbours(known, "listing_id", "amenities")


def amenity_vocabulary(stg_list: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct lower-cased amenity items with the number of baselines and spans holding each."""
    def items(df: DataFrame, arr: Column, name: str) -> DataFrame:
        per_list = df.select(F.explode(F.array_distinct(F.transform(arr, F.lower))).alias("item"))
        return per_list.groupBy("item").agg(F.count(F.lit(1)).alias(name))
    base = items(stg_list, P.parse_amenity_list("amenities"), "baseline_listings")
    span = items(spans, F.col("amenities"), "spans")
    out = base.join(span, "item", "full_outer")
    return out.select("item", F.coalesce("baseline_listings", F.lit(0)).alias("baseline_listings"),
                      F.coalesce("spans", F.lit(0)).alias("spans"))


# ---------------------------------------------------------------- listing audits

def neighborhood_name_variants(stg_list: DataFrame) -> DataFrame:
    """Neighborhood spellings that differ only in case or surrounding white space."""
    norm = F.lower(P.strip_space("neighborhood"))
    per = (stg_list.where(F.col("neighborhood").isNotNull())
           .groupBy(norm.alias("normalized"), F.col("neighborhood").alias("spelling"))
           .agg(F.count(F.lit(1)).alias("listings")))
    w = Window.partitionBy("normalized")
    return per.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2).drop("_n")


def orphan_listing_activity(stg_cal: DataFrame, stg_changes: DataFrame, stg_list: DataFrame) -> DataFrame:
    """Per listing seen in the calendar or change log but not in listings: activity totals."""
    nights = stg_cal.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("nights"),
        F.count_if(M.booked()).alias("booked_nights"),
        booked_revenue().alias("revenue"))
    events = stg_changes.groupBy("listing_id").agg(F.count(F.lit(1)).alias("events"))
    known = stg_list.select("listing_id").where(F.col("listing_id").isNotNull())
    both = nights.join(events, "listing_id", "full_outer").join(known, "listing_id", "left_anti")
    return both.select(
        "listing_id",
        F.coalesce("nights", F.lit(0)).cast("long").alias("nights"),
        F.coalesce("booked_nights", F.lit(0)).cast("long").alias("booked_nights"),
        F.coalesce("revenue", zero_money()).alias("revenue"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"))


# ---------------------------------------------------------------- fact reports

def listing_pair_snapshot(fact: DataFrame, past: dt.date = M.DEFAULT_PAST,
                          recent: dt.date = M.DEFAULT_RECENT) -> DataFrame:
    """State of each listing on both comparison dates: availability, booking and price."""
    return temporal.pair_dates(
        fact, "listing_id", "date", past, recent,
        past_cols=["neighborhood", F.col("is_available").alias("available_past"),
                   M.booked().alias("booked_past"), F.col("price").alias("price_past")],
        recent_cols=[F.col("is_available").alias("available_recent"),
                     M.booked().alias("booked_recent"), F.col("price").alias("price_recent")],
    ).select("listing_id", "neighborhood", "available_past", "available_recent", "booked_past",
             "booked_recent", "price_past", "price_recent")


def listing_price_change(fact: DataFrame, past: dt.date = M.DEFAULT_PAST,
                         recent: dt.date = M.DEFAULT_RECENT) -> DataFrame:
    """Per listing on both dates, its price on each and the exact percent change."""
    pairs = temporal.pair_dates(
        fact, "listing_id", "date", past, recent,
        past_cols=["neighborhood", F.col("price").alias("price_past")],
        recent_cols=[F.col("price").alias("price_recent")])
    change = A.percent(F.col("price_recent") - F.col("price_past"), F.col("price_past"))
    return pairs.select("listing_id", "neighborhood", "price_past", "price_recent",
                        change.alias("pct_change"))


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("date").isNotNull())


def listing_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per listing and month: nights, booked nights and booked revenue."""
    return dated(fact).groupBy("listing_id", M.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("nights"),
        F.count_if(M.booked()).alias("booked_nights"),
        booked_revenue().alias("revenue"))


def neighborhood_monthly_revenue_share(fact: DataFrame) -> DataFrame:
    """Booked revenue per neighborhood and month, with its share of the month's total."""
    per = (dated(fact).where(M.booked())
           .groupBy(M.month_of().alias("month"), "neighborhood").agg(money_sum().alias("revenue")))
    w = Window.partitionBy("month")
    out = per.withColumn("month_revenue", F.sum("revenue").over(w))
    return out.select("month", "neighborhood", "revenue", "month_revenue",
                      A.percent("revenue", "month_revenue").alias("pct_of_month"))


def amenity_revenue_monthly_all_flags(fact: DataFrame) -> DataFrame:
    """Monthly booked revenue split by presence of each tracked amenity, with shares.

    One pass over the fact: each booked night yields one (amenity, present) row
    per tracked amenity with a known flag.
    """
    pairs = F.array(*[F.struct(F.lit(label).alias("amenity"), F.col(flag).alias("present"))
                      for label, flag in M.TRACKED_AMENITIES])
    rows = (fact.where(M.booked() & F.col("date").isNotNull())
            .select(M.month_of().alias("month"), "price", F.explode(pairs).alias("p"))
            .where(F.col("p.present").isNotNull()))
    per = rows.groupBy("month", F.col("p.amenity").alias("amenity"), F.col("p.present").alias("present")).agg(
        F.sum("price").alias("total_revenue"))
    w = Window.partitionBy("month", "amenity")
    out = per.withColumn("monthly_total_revenue", F.sum("total_revenue").over(w))
    return out.select("month", "amenity", "present", "total_revenue", "monthly_total_revenue",
                      A.percent("total_revenue", "monthly_total_revenue").alias("pct_of_monthly_revenue"))


def amenity_flag_coverage_monthly(fact: DataFrame) -> DataFrame:
    """Per month: nights, nights with known amenities, and the share with each tracked amenity."""
    agg = dated(fact).groupBy(M.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("nights"),
        F.count("amenities").alias("known_nights"),
        *[F.count_if(F.col(flag)).alias(f"_{flag}") for _, flag in M.TRACKED_AMENITIES])
    names = {"has_ac": "ac_pct", "has_lockbox": "lockbox_pct", "has_first_aid_kit": "first_aid_kit_pct"}
    return agg.select("month", "nights", "known_nights",
                      *[A.percent_of_counts(F.col(f"_{flag}"), F.col("known_nights")).alias(names[flag])
                        for _, flag in M.TRACKED_AMENITIES])


def daily_market_kpis(fact: DataFrame) -> DataFrame:
    """Per night: listed, available, booked and blocked counts, revenue, ADR and occupancy."""
    agg = dated(fact).groupBy("date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("is_available")).alias("available"),
        F.count_if(M.booked()).alias("booked"),
        F.count_if((F.col("is_available") == F.lit(False)) & ~M.booked()).alias("blocked"),
        booked_revenue().alias("revenue"),
        F.count_if(M.booked() & F.col("price").isNotNull()).alias("_priced"))
    adr = F.try_divide(F.col("revenue").cast("double"), F.col("_priced").cast("double"))
    return agg.select("date", "listed", "available", "booked", "blocked", "revenue",
                      adr.alias("adr"),
                      F.try_divide(F.col("booked").cast("double"), F.col("listed").cast("double")).alias("occupancy"))


def monthly_occupancy_by_neighborhood(fact: DataFrame) -> DataFrame:
    """Share of calendar nights booked per neighborhood and month."""
    agg = (dated(fact).where(F.col("neighborhood").isNotNull())
           .groupBy(M.month_of().alias("month"), "neighborhood").agg(
               F.count(F.lit(1)).alias("nights"), F.count_if(M.booked()).alias("booked_nights")))
    return agg.withColumn("occupancy_pct", A.percent_of_counts(F.col("booked_nights"), F.col("nights")))


def rolling_7day_revenue_by_neighborhood(fact: DataFrame) -> DataFrame:
    """Per neighborhood and night: that night's booked revenue and the trailing 7 calendar days'."""
    per_day = (dated(fact).where(F.col("neighborhood").isNotNull())
               .groupBy("neighborhood", "date").agg(booked_revenue().alias("day_revenue")))
    w = (Window.partitionBy("neighborhood").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-6, Window.currentRow))
    return per_day.withColumn("revenue_7d", F.sum("day_revenue").over(w))


def weekend_price_premium(fact: DataFrame) -> DataFrame:
    """Per neighborhood: average price on Friday and Saturday nights, on other nights, and the premium."""
    rows = dated(fact).where(F.col("neighborhood").isNotNull() & F.col("price").isNotNull())
    weekend = F.dayofweek("date").isin(6, 7)
    agg = rows.groupBy("neighborhood").agg(
        F.sum(F.when(weekend, F.col("price"))).alias("_s_we"), F.count_if(weekend).alias("_n_we"),
        F.sum(F.when(~weekend, F.col("price"))).alias("_s_wd"), F.count_if(~weekend).alias("_n_wd"))
    return agg.select(
        "neighborhood",
        M.average("_s_we", "_n_we").alias("avg_weekend"),
        M.average("_s_wd", "_n_wd").alias("avg_weekday"),
        A.percent_change_of_averages("_s_wd", "_n_wd", "_s_we", "_n_we").alias("premium_pct"))


def revenue_by_room_type_monthly(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Booked nights and revenue per room type (as stored) and month."""
    per_listing = (dated(fact).where(M.booked())
                   .groupBy("listing_id", M.month_of().alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")))
    rooms = dim.groupBy("listing_id").agg(F.min(F.struct(
        F.col("room_type").isNull().alias("m"), F.col("room_type"))).alias("_r")).select(
        "listing_id", F.col("_r.room_type").alias("room_type"))
    joined = per_listing.join(rooms, "listing_id", "left")
    return joined.groupBy("month", "room_type").agg(
        F.sum("n").alias("booked_nights"), money_sum("r").alias("revenue"))


def host_portfolio_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per host: listings, distinct neighborhoods, booked nights and booked revenue."""
    hosts = dim.where(F.col("host_id").isNotNull())
    held = hosts.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighborhood").alias("neighborhoods"))
    per_listing = (fact.where(M.booked()).groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")))
    owned = hosts.select("host_id", "listing_id").distinct()
    activity = owned.join(per_listing, "listing_id", "inner").groupBy("host_id").agg(
        F.sum("n").alias("booked_nights"), F.sum("r").alias("revenue"))
    out = held.join(activity, "host_id", "left")
    return out.select("host_id", "listings", "neighborhoods",
                      F.coalesce("booked_nights", F.lit(0)).cast("long").alias("booked_nights"),
                      F.coalesce("revenue", zero_money()).alias("revenue"))


# ---------------------------------------------------------------- further audits

# A night's price counts as an outlier when it is this many times above, or
# below one over this many times, the listing's median nightly price.
OUTLIER_FACTOR = 5


def price_outlier_nights(stg_cal: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Nights whose price is far from the listing's usual price.

    The usual price is the median of the listing's positive clean prices. A
    night is listed when its price is not positive, or at least ``factor``
    times above or below that median; such nights are usually currency text
    read with the wrong separators (``$1.234,00`` read as 1.234) or typing
    slips. The median is taken per listing, over at most one row per night.
    """
    priced = stg_cal.where(F.col("price").isNotNull() & F.col("date").isNotNull())
    usual = (priced.where(F.col("price") > 0).groupBy("listing_id")
             .agg(F.median(F.col("price").cast("double")).alias("typical_price")))
    joined = priced.join(usual, "listing_id", "left")
    ratio = F.try_divide(F.col("price").cast("double"), F.col("typical_price"))
    far = ((F.col("price") <= 0) | (ratio >= F.lit(float(factor))) | (ratio <= F.lit(1.0 / factor)))
    return joined.where(far).select("listing_id", "date", "price", "typical_price",
                                    F.when(F.col("typical_price") > 0, ratio).alias("ratio"))


def stay_length_distribution_monthly(stays: DataFrame) -> DataFrame:
    """Number of stays of each length per month of arrival (first night)."""
    return (stays.groupBy(M.month_of("first_night").alias("month"), "nights")
            .agg(F.count(F.lit(1)).alias("stays")))
