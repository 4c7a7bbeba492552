"""Stored-table workflows: the full build, incremental refreshes and merges.

Tables are Parquet folders. Incremental work uses Spark's dynamic partition
overwrite: only the partitions that receive rows are replaced, the rest of the
table is left as it is. Every step can be re-run after a failure and gives the
same table, because each replaced partition is computed from inputs that the
step does not modify.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.plans import checks as C
from staymart.plans import models as M
from staymart.plans import reports as R
from staymart.plans.lodging import Lodging
from staymart.sources import sinks

# Days before the last stored night that an incremental refresh rebuilds.
DEFAULT_LOOKBACK_DAYS = 3

MODEL_NAMES = (
    "stg_listings", "stg_calendar", "stg_amenities_changelog", "int_amenities_changelog_spanned",
    "int_daily_listing_amenities", "dim_listings", "fct_daily_listing_performance",
    "rpt_amenity_revenue_monthly", "rpt_neighborhood_pricing_change", "rpt_picky_renter_longest_stay",
)


def read_stored(location: str, like: DataFrame) -> DataFrame:
    """Read a stored table back with the columns of ``like``, also when it holds no rows and thus no files."""
    return like.sparkSession.read.schema(like.schema).parquet(location).select(*like.columns)


# ---------------------------------------------------------------- full build

def build_all_models(lodging: Lodging, target: str) -> DataFrame:
    """Build the ten models in dependency order under ``target`` and run every check.

    Tables (clean calendar, spans, daily amenities, fact, three reports) are
    written and read back, so each later model reads stored files and a lost
    executor recomputes from them, not from the raw sources. The fact is built
    from the stored clean calendar and spans directly (it equals the join with
    the stored daily amenities, without shuffling every night's list again). Views (clean
    listings, clean change log, listing dimension) are published by name. The
    check summary is written to ``target/check_results``; failures never stop
    the build. Returns one row per model with its row count.
    """
    L = lodging

    def path(name: str) -> str:
        return os.path.join(target, name)

    stg_list = sinks.publish_view(L.stg_listings, "stg_listings")
    stg_changes = sinks.publish_view(L.stg_amenities_changelog, "stg_amenities_changelog")
    dim = sinks.publish_view(M.dim_listings(stg_list), "dim_listings")
    stg_cal = sinks.write_clustered(L.stg_calendar, path("stg_calendar"), ["listing_id", "date"])
    spans = sinks.write_table(M.int_amenities_changelog_spanned(stg_changes),
                              path("int_amenities_changelog_spanned"))
    daily = sinks.write_table(M.int_daily_listing_amenities(stg_cal, stg_list, spans),
                              path("int_daily_listing_amenities"))
    nights, restore = Lodging.with_models(L, stg_listings=stg_list, stg_calendar=stg_cal, spans=spans).packed_fact
    fact = sinks.write_clustered(nights, path("fct_daily_listing_performance"), ["date", "listing_id"], restore)
    revenue = sinks.write_table(M.rpt_amenity_revenue_monthly(fact), path("rpt_amenity_revenue_monthly"))
    pricing = sinks.write_table(M.rpt_neighborhood_pricing_change(fact),
                                path("rpt_neighborhood_pricing_change"))
    longest = sinks.write_table(M.rpt_picky_renter_longest_stay(fact), path("rpt_picky_renter_longest_stay"))

    stored = Lodging.with_models(
        L, stg_listings=stg_list, stg_calendar=stg_cal, stg_amenities_changelog=stg_changes,
        spans=spans, daily_amenities=daily, dim_listings=dim, fact=fact,
        amenity_revenue_monthly=revenue, picky_renter_longest_stay=longest,
        neighborhood_pricing=pricing)
    sinks.write_table(C.check_suite(stored), path("check_results"))

    tables = dict(zip(MODEL_NAMES, (stg_list, stg_cal, stg_changes, spans, daily, dim, fact,
                                    revenue, pricing, longest)))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- incremental fact

def store_fact_by_day(lodging: Lodging, location: str) -> DataFrame:
    """Store the fact with one partition per night (a NULL night has its own)."""
    nights, restore = lodging.packed_fact
    sinks.write_partitioned(nights, location, "date", sort_keys=["listing_id"], restore=restore)
    return read_stored(location, lodging.fact)


def refresh_cutoff(stored: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> dt.date | None:
    """First night to rebuild: the last stored night minus the lookback, or None when empty."""
    last = stored.agg(F.max("date")).first()[0]
    return None if last is None else last - dt.timedelta(days=lookback_days)


def refresh_fact(lodging: Lodging, location: str,
                 lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Refresh a day-partitioned fact from (possibly extended) sources.

    First run (no complete table yet): a full load; one that was stopped is started again.
    Later runs rebuild only the nights from ``last stored night - lookback_days`` on,
    replacing those day partitions; older partitions and the NULL-night partition are
    untouched. The cutoff is resolved from the stored table before anything is written.
    """
    spark = lodging.spark
    if not sinks.is_complete(spark, location):
        return store_fact_by_day(lodging, location)
    sinks.finish_swap(spark, location, "date", sort_keys=["listing_id"])
    cutoff = refresh_cutoff(read_stored(location, lodging.fact), lookback_days)
    if cutoff is None:
        return store_fact_by_day(lodging, location)
    recent = lodging.fact.where(F.col("date") >= F.lit(cutoff))
    sinks.swap_partitions(recent, location, "date", sort_keys=["listing_id"])
    return read_stored(location, lodging.fact)


# ---------------------------------------------------------------- month partitions

def store_fact_by_month(lodging: Lodging, location: str) -> DataFrame:
    """Store the fact with an added ``month`` column, one partition per month, fully replaced."""
    nights, restore = lodging.packed_fact
    sinks.write_partitioned(nights.withColumn("month", M.month_of()), location, "month",
                            sort_keys=["date", "listing_id"], restore=restore)
    return read_stored(location, lodging.fact.withColumn("month", M.month_of()))


# ---------------------------------------------------------------- calendar merge

def store_calendar_by_day(stg_cal: DataFrame, location: str) -> DataFrame:
    """Store the clean calendar with one partition per night."""
    sinks.write_partitioned(stg_cal, location, "date", sort_keys=["listing_id"])
    return read_stored(location, stg_cal)


def merge_calendar(location: str, raw_delta: DataFrame) -> DataFrame:
    """Merge a later raw calendar extract into a stored clean calendar, in place by key.

    The result equals the clean calendar of the old and new raw rows together:
    a night present in both keeps the better-ranked row, new nights are added
    and other nights are unchanged. Only the night partitions the extract
    touches are read and rewritten; the merged rows are stored beside the table
    first, so a merge that was stopped is completed by the next one. Merging the same
    extract twice changes nothing.
    """
    spark = raw_delta.sparkSession
    sinks.finish_swap(spark, location, "date", sort_keys=["listing_id"])
    updates = M.stg_calendar(raw_delta)
    existing = read_stored(location, updates)
    touched = sinks.rows_of_partitions(existing, updates, "date")
    merged = M.best_night(touched.unionByName(updates))
    sinks.swap_partitions(merged, location, "date", sort_keys=["listing_id"])
    return read_stored(location, updates)


# ---------------------------------------------------------------- rejects

def quarantine_calendar(calendar: DataFrame, rejects_location: str, accepted_location: str) -> DataFrame:
    """Write rejected raw calendar rows (with reasons) and the accepted clean calendar.

    Returns the stored rejects.
    """
    sinks.write_clustered(M.stg_calendar(calendar), accepted_location, ["listing_id", "date"])
    return sinks.write_table(R.calendar_rejects(calendar), rejects_location)

