"""Report and audit jobs over the lodging models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import features
from staymart.plans import insights as I
from staymart.plans import late_changes
from staymart.plans import reports as R
from staymart.plans.lodging import Lodging
from staymart.session import fresh_location
from staymart.sources import readers, sinks

# Second pair of comparison dates for re-running the neighborhood price report.
RERUN_PAST = dt.date(2022, 1, 3)
RERUN_RECENT = dt.date(2022, 7, 4)


def _lodging(spark: SparkSession, source_dir: str) -> Lodging:
    return Lodging.from_dir(spark, source_dir)


def reservation_id_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservation ids that appear under more than one listing."""
    return R.reservation_id_reuse(_lodging(spark, source_dir).stg_calendar)


def reservation_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights grouped into stays per listing and reservation."""
    return R.reservation_stays(_lodging(spark, source_dir).stg_calendar)


def stays_below_minimum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays shorter than the minimum stay in force on their first night."""
    return R.stays_below_minimum(R.reservation_stays(_lodging(spark, source_dir).stg_calendar))


def longest_available_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest run of consecutive available nights per listing."""
    return R.longest_available_run(_lodging(spark, source_dir).stg_calendar)


def longest_stay_with_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest bookable stay for a renter needing air conditioning and wifi."""
    return R.longest_stay_with_amenities(_lodging(spark, source_dir).fact)


def listing_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing, price on both comparison dates and the percent change."""
    return R.listing_price_change(_lodging(spark, source_dir).fact)


def listing_price_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive nights at one unchanged price."""
    return R.listing_price_spans(_lodging(spark, source_dir).stg_calendar)


def amenities_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity list in force for every known listing on 2022-01-15."""
    L = _lodging(spark, source_dir)
    return R.amenities_as_of(L.stg_listings, L.stg_amenities_changelog, L.spans)


def amenity_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items added and removed at each amenity change."""
    return R.amenity_change_events(_lodging(spark, source_dir).spans)


def merged_amenity_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity history with identical neighbouring spans merged."""
    return R.merged_amenity_spans(_lodging(spark, source_dir).spans)


def amenity_flag_coverage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, nights with known amenities and the share with each tracked amenity."""
    return R.amenity_flag_coverage_monthly(_lodging(spark, source_dir).fact)


def amenity_revenue_monthly_all_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue split by each tracked amenity."""
    return R.amenity_revenue_monthly_all_flags(_lodging(spark, source_dir).fact)


def amenity_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amenity items with baseline and span counts."""
    L = _lodging(spark, source_dir)
    return R.amenity_vocabulary(L.stg_listings, L.spans)


def calendar_coverage_by_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nights, range, missing nights and repeats per listing of the raw calendar."""
    return R.calendar_coverage_by_listing(_lodging(spark, source_dir).calendar)


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing nights inside each listing's calendar range."""
    return R.calendar_gaps(_lodging(spark, source_dir).stg_calendar)


def duplicate_calendar_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated raw nights whose copies disagree once parsed."""
    return R.duplicate_calendar_conflicts(_lodging(spark, source_dir).calendar)


def changelog_superseded_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events replaced by a later change on the same day."""
    return R.changelog_superseded_changes(_lodging(spark, source_dir).stg_amenities_changelog)


def changelog_timestamp_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes at one instant carrying different texts."""
    return R.changelog_timestamp_ties(_lodging(spark, source_dir).stg_amenities_changelog)


def malformed_amenity_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity texts that do not parse as a list."""
    L = _lodging(spark, source_dir)
    return R.malformed_amenity_text(L.stg_listings, L.stg_amenities_changelog)


def orphan_listing_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity of listings missing from the listing snapshot."""
    L = _lodging(spark, source_dir)
    return R.orphan_listing_activity(L.stg_calendar, L.stg_amenities_changelog, L.stg_listings)


def listing_pair_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's state on both comparison dates."""
    return R.listing_pair_snapshot(_lodging(spark, source_dir).fact)


def neighborhood_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighborhoods stored under several spellings."""
    return R.neighborhood_name_variants(_lodging(spark, source_dir).stg_listings)


def listing_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights, booked nights and revenue per listing and month."""
    return R.listing_monthly_revenue(_lodging(spark, source_dir).fact)


def neighborhood_monthly_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per neighborhood and month with its share of the month."""
    return R.neighborhood_monthly_revenue_share(_lodging(spark, source_dir).fact)


def daily_market_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly market counts, revenue, ADR and occupancy."""
    return R.daily_market_kpis(_lodging(spark, source_dir).fact)


def monthly_occupancy_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of nights booked per neighborhood and month."""
    return R.monthly_occupancy_by_neighborhood(_lodging(spark, source_dir).fact)


def rolling_7day_revenue_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly and trailing seven-day revenue per neighborhood."""
    return R.rolling_7day_revenue_by_neighborhood(_lodging(spark, source_dir).fact)


def weekend_price_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend against weekday average price per neighborhood."""
    return R.weekend_price_premium(_lodging(spark, source_dir).fact)


def revenue_by_room_type_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights and revenue per room type and month."""
    L = _lodging(spark, source_dir)
    return R.revenue_by_room_type_monthly(L.fact, L.dim_listings)


def host_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, neighborhoods, booked nights and revenue per host."""
    L = _lodging(spark, source_dir)
    return R.host_portfolio_summary(L.fact, L.dim_listings)


def rpt_neighborhood_pricing_change_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighborhood price report re-run for 2022-01-03 against 2022-07-04.

    The report is first stored for the default dates, then the re-run replaces
    that stored table in place; the same logic runs with other parameters.
    """
    lodging = _lodging(spark, source_dir)
    location = fresh_location(spark, "rpt_neighborhood_pricing_change")
    sinks.write_table(lodging.neighborhood_pricing_change(), location)
    rerun = lodging.neighborhood_pricing_change(RERUN_PAST, RERUN_RECENT)
    return sinks.write_table(rerun, location)


def price_outlier_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights priced far from their listing's median price."""
    return R.price_outlier_nights(_lodging(spark, source_dir).stg_calendar)


def stay_length_distribution_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays of each length per month of arrival."""
    return R.stay_length_distribution_monthly(R.reservation_stays(_lodging(spark, source_dir).stg_calendar))


def minimum_stay_compliance_by_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each host's stays shorter than the minimum stay on arrival."""
    L = _lodging(spark, source_dir)
    return R.minimum_stay_compliance_by_host(R.reservation_stays(L.stg_calendar), L.dim_listings)


def unsellable_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Available nights that no stay can cover, as runs with their asking price."""
    return I.unsellable_gaps(_lodging(spark, source_dir).stg_calendar)


def listing_price_vs_market_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and booking rate of each listing and month against its market."""
    L = _lodging(spark, source_dir)
    return I.listing_price_vs_market_monthly(L.stg_calendar, L.stg_listings)


def amenity_added_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking rate and price before and after listings added each amenity."""
    L = _lodging(spark, source_dir)
    return I.amenity_added_effect(L.stg_calendar, R.amenity_change_events(L.spans))


def late_change_window_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights and revenue that the later calendar extract changes, by their age."""
    extract = readers.read_calendar_delta(spark, readers.table_location(source_dir, "calendar_delta"))
    return late_changes.late_change_window(_lodging(spark, source_dir).calendar, extract)


def neighborhood_revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each neighborhood's revenue from July 2021 to July 2022, by cause."""
    L = _lodging(spark, source_dir)
    return I.neighborhood_revenue_change_drivers(L.stg_calendar, L.stg_listings)


def listing_night_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing and night, what was known 28 days ahead, to train price and booking models on."""
    L = _lodging(spark, source_dir)
    return features.listing_night_features(L.stg_calendar, L.stg_listings, L.spans)
