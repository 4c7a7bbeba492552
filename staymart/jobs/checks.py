"""Data-check jobs: each returns the violations of one declared check, or the suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import checks as C
from staymart.plans.lodging import Lodging
from staymart.sources import readers


def check_listing_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing ids repeated in the raw snapshot (error)."""
    return C.listing_id_unique(Lodging.from_dir(spark, source_dir).listings)


def check_listing_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listing rows missing a host id or a neighborhood (error)."""
    return C.listing_required_fields(Lodging.from_dir(spark, source_dir).listings)


def check_calendar_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw calendar nights that repeat (error)."""
    return C.calendar_grain(Lodging.from_dir(spark, source_dir).calendar)


def check_room_type_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean room types outside the accepted four (error)."""
    return C.room_type_accepted(Lodging.from_dir(spark, source_dir).stg_listings)


def check_calendar_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean calendar rows with a missing date, availability or price, or a negative price (error)."""
    return C.calendar_values(Lodging.from_dir(spark, source_dir).stg_calendar)


def check_calendar_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean calendar nights of listings missing from the clean listings (warning)."""
    L = Lodging.from_dir(spark, source_dir)
    return C.calendar_orphans(L.stg_calendar, L.stg_listings)


def check_changelog_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events of listings missing from the clean listings (warning)."""
    L = Lodging.from_dir(spark, source_dir)
    return C.changelog_orphans(L.stg_amenities_changelog, L.stg_listings)


def check_longest_stay_listing_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest-stay rows whose listing is not in the dimension (error)."""
    L = Lodging.from_dir(spark, source_dir)
    return C.longest_stay_listing_exists(L.picky_renter_longest_stay, L.dim_listings)


def check_span_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity spans that are inverted or overlap their predecessor (error)."""
    return C.span_overlap(Lodging.from_dir(spark, source_dir).spans)


def check_changelog_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw change rows missing a listing id, a change time or an amenity list (error)."""
    return C.changelog_required(Lodging.from_dir(spark, source_dir).changelog)


def check_suite_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 54 declared checks, one outcome row each, over models computed once."""
    return C.check_suite(Lodging.from_dir(spark, source_dir).materialized())


def source_column_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw sources compared with the declared ones."""
    return readers.column_report(spark, source_dir)
